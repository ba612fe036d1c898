"""Price queries over a folder of tables: bulk update, audit, review queue, history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.functions.materialize import write_snapshot
from rowsentry.operators import prices as ops
from rowsentry.plans.common import Tables
from rowsentry.operators.reports import quantile_rows

PRICE_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT ON (stmt_id, row_no) * FROM product_change),
lp AS (SELECT * FROM ch WHERE list_contains(assigned_columns, 'list_price')),
audit AS (
  SELECT CAST(row_number() OVER (ORDER BY stmt_id, product_id) AS BIGINT) AS audit_id, stmt_id, product_id,
         old_list_price AS old_price, new_list_price AS new_price, actor AS modified_by, stmt_ts AS modified_date
  FROM lp WHERE old_list_price IS NOT NULL AND new_list_price IS NOT NULL AND old_list_price <> new_list_price),
queue AS (
  SELECT CAST(row_number() OVER (ORDER BY stmt_id, product_id) AS BIGINT) AS queue_id, stmt_id, product_id,
         old_list_price AS old_price, new_list_price AS new_price, actor AS changed_by, stmt_ts AS change_date,
         'Pending' AS review_status
  FROM lp WHERE new_list_price < old_list_price * 0.8)
"""

PRICE_CHANGE_AUDIT_SQL = PRICE_CHANGES_SQL + "SELECT * FROM audit"
PRICE_REVIEW_QUEUE_SQL = PRICE_CHANGES_SQL + "SELECT * FROM queue"

REVIEW_QUEUE_BACKLOG_SQL = PRICE_CHANGES_SQL + """
SELECT a.modified_by AS actor, count(*) AS audited_changes,
       count(q.queue_id) AS queued, CAST(count(q.queue_id) AS DOUBLE) / count(*) AS queued_share
FROM audit a LEFT JOIN queue q ON q.stmt_id = a.stmt_id AND q.product_id = a.product_id
GROUP BY a.modified_by
"""

PRICE_UPDATE_APPLY_SQL = """
SELECT product_id, starts_with(product_number, 'BK') AS chosen, list_price AS old_price,
       CASE WHEN starts_with(product_number, 'BK') THEN CAST(round(list_price * 0.7, 4) AS DECIMAL(19,4))
            ELSE list_price END AS new_price
FROM product
"""

PRODUCT_PRICE_UPSERT_SQL = """
WITH ch AS (SELECT DISTINCT ON (stmt_id, row_no) * FROM product_change),
lp AS (SELECT product_id, arg_max({'v': new_list_price}, (stmt_id, row_no)).v AS v, count(*) AS n FROM ch
       WHERE list_contains(assigned_columns, 'list_price') GROUP BY product_id),
rp AS (SELECT product_id, arg_max({'v': new_reorder_point}, (stmt_id, row_no)).v AS v, count(*) AS n FROM ch
       WHERE list_contains(assigned_columns, 'reorder_point') GROUP BY product_id),
ts AS (SELECT product_id, arg_max(stmt_ts, (stmt_id, row_no)) AS v FROM ch GROUP BY product_id)
SELECT p.product_id, CASE WHEN lp.n IS NOT NULL THEN lp.v ELSE p.list_price END AS list_price,
       CASE WHEN rp.n IS NOT NULL THEN rp.v ELSE p.reorder_point END AS reorder_point,
       coalesce(ts.v, p.modified_date) AS modified_date
FROM product p LEFT JOIN lp USING (product_id) LEFT JOIN rp USING (product_id) LEFT JOIN ts USING (product_id)
"""

PRICE_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT ON (stmt_id, row_no) * FROM product_change),
seq AS (
  SELECT product_id, NULL::BIGINT AS stmt_id, NULL::INT AS row_no, NULL::TIMESTAMP AS stmt_ts, list_price AS price
  FROM product
  UNION ALL
  SELECT product_id, stmt_id, row_no, stmt_ts, new_list_price FROM ch
  WHERE list_contains(assigned_columns, 'list_price') AND product_id IN (SELECT product_id FROM product)),
marked AS (
  SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS rn FROM seq
  WINDOW w AS (PARTITION BY product_id ORDER BY stmt_id NULLS FIRST, row_no NULLS FIRST)),
opens AS (SELECT * FROM marked WHERE rn = 1 OR price IS DISTINCT FROM prev)
SELECT product_id, CAST(row_number() OVER w AS INT) AS version, price AS list_price, stmt_ts AS valid_from,
       lead(stmt_ts) OVER w AS valid_to
FROM opens WINDOW w AS (PARTITION BY product_id ORDER BY stmt_id NULLS FIRST, row_no NULLS FIRST)
"""

PRICE_AS_OF_SALE_SQL = """
WITH h AS (""" + PRICE_HISTORY_SQL + """),
lines AS (SELECT DISTINCT ON (stmt_id, row_no) * FROM sales_line_change)
SELECT l.stmt_id, l.row_no, l.product_id, l.unit_price, h.list_price AS list_price_at_sale
FROM lines l LEFT JOIN h ON h.product_id = l.product_id
  AND (h.valid_from IS NULL OR h.valid_from <= l.stmt_ts) AND (h.valid_to IS NULL OR l.stmt_ts < h.valid_to)
"""


PRICE_LOG_GAPS_SQL = """
WITH rows AS (SELECT DISTINCT ON (stmt_id, row_no) * FROM product_change WHERE list_contains(assigned_columns, 'list_price')),
known AS (
  SELECT r.*, CASE WHEN row_number() OVER w = 1 THEN p.list_price ELSE lag(new_list_price) OVER w END AS expected
  FROM rows r JOIN product p USING (product_id) WINDOW w AS (PARTITION BY product_id ORDER BY stmt_id, row_no))
SELECT stmt_id, row_no, product_id, 'Outside' AS gap, expected AS price_before, old_list_price AS price_after
FROM known WHERE old_list_price IS DISTINCT FROM expected
UNION ALL
SELECT stmt_id, row_no, product_id, 'Unlogged', old_list_price, new_list_price
FROM known WHERE (old_list_price IS NULL) <> (new_list_price IS NULL)
"""


def price_log_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """List-price changes missing from the audit log: to or from NULL, or made outside the logged statements."""
    t = Tables(spark, base_dir)
    return ops.price_gaps(t.product, t.product_change)


def price_update_apply(spark: SparkSession, base_dir: str, factor: Decimal = Decimal("0.7"),
                       prefix: str = "BK") -> DataFrame:
    """One bulk update: multiply the price of products whose number starts with ``prefix``.

    Exact decimal arithmetic; the product is rounded half away from zero to 4 places.
    """
    product = Tables(spark, base_dir).product
    chosen = F.coalesce(F.col("product_number").startswith(F.lit(prefix)), F.lit(False))
    new = F.round(F.col("list_price") * F.lit(Decimal(factor)), 4).cast("decimal(19,4)")
    return product.select("product_id", chosen.alias("chosen"), F.col("list_price").alias("old_price"),
                          F.when(chosen, new).otherwise(F.col("list_price")).alias("new_price"))


def price_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every actual list-price change in the feed, numbered by statement and product."""
    return ops.audit_log(Tables(spark, base_dir).product_change)


def price_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """List-price drops of more than 20%, pending review."""
    return ops.review_queue(Tables(spark, base_dir).product_change)


def product_price_upsert(spark: SparkSession, base_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Product list price, reorder point and modified date after every statement.

    The whole new product table is written to ``snapshot_dir``, or to a new folder below the shared one.
    """
    t = Tables(spark, base_dir)
    merged = ops.apply_merge_state(t.product, ops.merge_state(t.product_change))
    return write_snapshot(merged, "product", snapshot_dir).select(
        "product_id", "list_price", "reorder_point", "modified_date")


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price versions per product with their validity intervals."""
    t = Tables(spark, base_dir)
    return ops.price_versions(t.product, t.product_change)


def price_as_of_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """The list price in force when each sales line statement ran."""
    t = Tables(spark, base_dir)
    versions = ops.price_versions(t.product, t.product_change)
    lines = t.feed("sales_line_change", columns=["stmt_id", "row_no", "product_id", "unit_price", "stmt_ts"])
    return ops.price_at(lines, versions).select("stmt_id", "row_no", "product_id", "unit_price",
                                                "list_price_at_sale")


def review_queue_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per actor: audited price changes, how many were queued, and the share."""
    changes = Tables(spark, base_dir).product_change
    audited = ops.audit_rows(changes).select("stmt_id", "product_id", F.col("modified_by").alias("actor"))
    queued = ops.review_rows(changes).select("stmt_id", "product_id", F.lit(1).alias("_q"))
    return (audited.join(queued, ["stmt_id", "product_id"], "left").groupBy("actor")
            .agg(F.count(F.lit(1)).alias("audited_changes"), F.count("_q").alias("queued"))
            .withColumn("queued_share", (F.col("queued") / F.col("audited_changes")).cast("double")))


def price_change_quantiles(spark: SparkSession, base_dir: str,
                           qs: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)) -> DataFrame:
    """Approximate distribution of relative price changes among audited changes."""
    audited = ops.audit_rows(Tables(spark, base_dir).product_change).where(F.col("old_price") > 0)
    rel = audited.select(((F.col("new_price") - F.col("old_price")) / F.col("old_price"))
                         .cast("double").alias("r"))
    return quantile_rows(rel, "r", qs)


def price_review_outcome_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the review outcome model ranks a fifth of the decisions after learning from the others."""
    from rowsentry.operators import review_model
    decisions = Tables(spark, base_dir).price_review_decision
    held_out = F.col("queue_ref") % 5 == 0
    training, rest = decisions.where(~held_out), decisions.where(held_out).withColumn("approved", F.coalesce(F.col("decision") == "Approved", F.lit(False)))
    rows = training.count()
    scored = review_model.approval_chance(review_model.train(training), rest) if rows else rest.withColumn("p_approved", F.lit(0.0))
    return review_model.roc_area(scored, "p_approved", "approved").select(
        F.lit(rows).cast("bigint").alias("training_rows"), F.col("rows").alias("held_out_rows"), F.col("positives").alias("held_out_approved"),
        F.when(F.lit(rows > 0), F.col("auc")).alias("auc"))


def price_review_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval probability for every queued price drop, learnt from past review decisions."""
    from rowsentry.operators import review_model
    t = Tables(spark, base_dir)
    model = review_model.train(t.price_review_decision)
    queue = ops.review_rows(t.product_change)
    return review_model.score(model, queue)
