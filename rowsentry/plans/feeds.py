"""Feed-health queries over all change feeds, and cross-rule reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry import schemas
from rowsentry.functions.materialize import new_folder, write_snapshot
from rowsentry.functions.scan import min_after
from rowsentry.operators import discount as disc
from rowsentry.operators import employees as emp
from rowsentry.operators import purchase_orders as po
from rowsentry.operators.gate import split_by_verdict
from rowsentry.plans.discount import DISCOUNT_UPDATE_GATE_SQL
from rowsentry.plans.common import Tables
from rowsentry.plans.inventory import insert_lines, sales_replay
from rowsentry.sources.tables import drop_copies, feed_intake, read_declared, table_path, write_intake

FEED_NAMES = ["sales_line_change", "product_change", "purchase_order_change", "employee_delete_request",
              "ddl_event"]


def _statement_feed(t: Tables, name: str) -> DataFrame:
    """stmt_id, row_no, stmt_ts, received_at of a raw feed (event_id plays stmt_id for events)."""
    raw = t.raw(name)
    if name == "ddl_event":
        return raw.select(F.col("event_id").alias("stmt_id"), F.lit(1).alias("row_no"), "stmt_ts", "received_at")
    return raw.select("stmt_id", "row_no", "stmt_ts", "received_at")


def late_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements received after a statement of the same feed with a larger stmt_id."""
    t = Tables(spark, base_dir)
    parts = []
    for name in FEED_NAMES:
        stmts = (_statement_feed(t, name).groupBy("stmt_id")
                 .agg(F.min("stmt_ts").alias("stmt_ts"), F.min("received_at").alias("received_at")))
        later = min_after(stmts, "stmt_id", "received_at", "_later_min")
        parts.append(later.where(F.col("received_at") > F.col("_later_min")).select(
            F.lit(name).alias("feed"), "stmt_id", "stmt_ts", "received_at",
            F.timestamp_diff("MICROSECOND", F.col("stmt_ts"), F.col("received_at")).alias("delay_us")))
    return reduce(DataFrame.unionByName, parts)


def duplicate_change_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows delivered more than once, with their number of copies."""
    t = Tables(spark, base_dir)
    parts = [(_statement_feed(t, name).groupBy("stmt_id", "row_no").agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1).select(F.lit(name).alias("feed"), "stmt_id", "row_no", "copies"))
             for name in FEED_NAMES]
    return reduce(DataFrame.unionByName, parts)


def daily_rule_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected statements per day and error code across the four gated rule sets."""
    t = Tables(spark, base_dir)
    updates = t.feed("sales_line_change", where=F.col("op") == "U")
    orders = t.purchase_order_change
    requests = t.employee_delete_request

    def timed(verdicts: DataFrame, feed: DataFrame) -> DataFrame:
        times = feed.groupBy("stmt_id").agg(F.min("stmt_ts").alias("stmt_ts"))
        return verdicts.where(~F.col("accepted")).join(times, "stmt_id").select("stmt_ts", "error_code")

    parts = [timed(sales_replay(t), insert_lines(t)),
             timed(disc.discount_gate(updates, t.sales_order_header, t.employee), updates),
             timed(po.order_gate(orders), orders),
             timed(emp.resolve_deletions(requests, t.employee, t.employee_department_history).verdicts, requests)]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy(F.to_date("stmt_ts").alias("day"), "error_code")
            .agg(F.count(F.lit(1)).alias("rejected_statements")))


def sales_line_feed_intake(spark: SparkSession, base_dir: str, intake_dir: str | None = None) -> DataFrame:
    """The sales line feed with copies dropped and inconsistent statements set aside.

    Rows, quarantine and the number of copies are written to ``intake_dir`` (default: a new folder).
    """
    name = "sales_line_change"
    raw = read_declared(spark, table_path(base_dir, name), schemas.TABLES[name], name)
    keys, statement_cols = schemas.FEEDS[name]
    intake = feed_intake(raw, keys, statement_cols,
                         required_when=[(F.col("op") == "U", "sales_order_detail_id")])
    return write_intake(intake, intake_dir or new_folder(spark, f"intake-{name}"))


def sales_line_upsert(spark: SparkSession, base_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Stored lines after accepted updates and accepted inserts, with the lines' origin.

    They are written to ``snapshot_dir``, or to a new folder below the shared one.
    """
    from rowsentry.plans.jobs import apply_updates, new_stored_lines
    t = Tables(spark, base_dir)
    stored, changes = t.sales_order_detail, t.raw("sales_line_change")
    updates = changes.where(F.col("op") == "U")  # the latest image is the same with copies
    up_verdicts = disc.discount_gate(updates, t.sales_order_header, t.employee)
    accepted_updates, _ = split_by_verdict(updates, up_verdicts)
    current = apply_updates(stored, accepted_updates).select(
        F.col("sales_order_detail_id").alias("stored_detail_id"),
        F.lit(None).cast("bigint").alias("origin_stmt_id"), F.lit(None).cast("int").alias("origin_row_no"),
        *schemas.SALES_ORDER_DETAIL.fieldNames())
    accepted_inserts, _ = split_by_verdict(changes.where(F.col("op") == "I"), sales_replay(t))
    added = new_stored_lines(stored, drop_copies(accepted_inserts, ["stmt_id", "row_no"])).select(
        F.lit(None).cast("bigint").alias("stored_detail_id"), F.col("stmt_id").alias("origin_stmt_id"),
        F.col("row_no").alias("origin_row_no"), *schemas.SALES_ORDER_DETAIL.fieldNames())
    return write_snapshot(current.unionByName(added), "sales_order_detail", snapshot_dir)


def sales_line_update_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored lines after the accepted updates alone, with the statement that last changed each."""
    from rowsentry.plans.jobs import apply_updates
    t = Tables(spark, base_dir)
    updates = t.feed("sales_line_change", where=F.col("op") == "U")
    accepted, _ = split_by_verdict(updates, disc.discount_gate(updates, t.sales_order_header, t.employee))
    return apply_updates(t.sales_order_detail, accepted, "last_stmt_id")


def _feed_statements_sql() -> str:
    parts = [f"SELECT '{n}' AS feed, stmt_id, row_no, stmt_ts, received_at FROM {n}" for n in FEED_NAMES[:-1]]
    parts.append("SELECT 'ddl_event' AS feed, event_id AS stmt_id, 1 AS row_no, stmt_ts, received_at FROM ddl_event")
    return "\nUNION ALL\n".join(parts)


LATE_STATEMENTS_SQL = f"""
WITH rows AS ({_feed_statements_sql()}),
s AS (SELECT feed, stmt_id, min(stmt_ts) AS stmt_ts, min(received_at) AS received_at FROM rows GROUP BY feed, stmt_id),
m AS (SELECT *, min(received_at) OVER (PARTITION BY feed ORDER BY stmt_id
                                      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later FROM s)
SELECT feed, stmt_id, stmt_ts, received_at, epoch_us(received_at) - epoch_us(stmt_ts) AS delay_us
FROM m WHERE received_at > later
"""

DUPLICATE_CHANGE_ROWS_SQL = f"""
WITH rows AS ({_feed_statements_sql()})
SELECT feed, stmt_id, row_no, count(*) AS copies FROM rows GROUP BY feed, stmt_id, row_no HAVING count(*) > 1
"""

SALES_LINE_FEED_INTAKE_SQL = """
WITH d AS (SELECT DISTINCT * FROM sales_line_change),
bad AS (SELECT stmt_id FROM d GROUP BY stmt_id
        HAVING count(DISTINCT op) > 1 OR count(DISTINCT actor) > 1 OR count(DISTINCT stmt_ts) > 1
            OR count(DISTINCT received_at) > 1
            OR (count(op) BETWEEN 1 AND count(*) - 1) OR (count(actor) BETWEEN 1 AND count(*) - 1)
            OR (count(stmt_ts) BETWEEN 1 AND count(*) - 1) OR (count(received_at) BETWEEN 1 AND count(*) - 1)
            OR max(CASE WHEN op = 'U' AND sales_order_detail_id IS NULL THEN 1 ELSE 0 END) = 1)
SELECT * FROM d WHERE stmt_id NOT IN (SELECT stmt_id FROM bad)
"""

SALES_LINE_UPDATE_REPLAY_SQL = f"""
WITH gate AS ({DISCOUNT_UPDATE_GATE_SQL}),
u AS (SELECT DISTINCT ON (sales_order_detail_id) f.* FROM sales_line_change f JOIN gate g USING (stmt_id)
      WHERE f.op = 'U' AND g.accepted ORDER BY sales_order_detail_id, stmt_id DESC, row_no DESC)
SELECT d.sales_order_detail_id, d.sales_order_id, coalesce(u.order_qty, d.order_qty) AS order_qty, d.product_id,
       coalesce(u.special_offer_id, d.special_offer_id) AS special_offer_id,
       coalesce(u.unit_price, d.unit_price) AS unit_price,
       coalesce(u.unit_price_discount, d.unit_price_discount) AS unit_price_discount, d.rowguid,
       coalesce(u.modified_date, d.modified_date) AS modified_date, u.stmt_id AS last_stmt_id
FROM sales_order_detail d LEFT JOIN u USING (sales_order_detail_id)
"""
