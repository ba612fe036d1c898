"""Jobs over the state that several rule sets share, and reports over all of their logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.functions.ids import number_rows
from rowsentry.functions.materialize import Scratch
from rowsentry.operators import employees as emp
from rowsentry.operators import prices as price_ops
from rowsentry.operators.reports import newest_of_all
from rowsentry.plans import discount, employees, inventory, jobs, prices, purchase_orders, schema_events
from rowsentry.sources.tables import drop_copies

# Verdict log and feed of the rule sets that judge statements.
VERDICT_LOGS = {"employee_delete_verdicts": "employee_delete_request", "purchase_order_verdicts": "purchase_order_change",
                "statement_verdicts": "sales_line_change", "update_verdicts": "sales_line_change"}


def all_rules_job(spark: SparkSession, tables_dir: str, store_root: str | None = None, batch_id: int = 1) -> DataFrame:
    """All five feeds through all six rule sets, as one database would see them; one verdict per statement.

    Rule sets run in the order in which they need one another: deletions first, since a seller who was
    removed is unknown to later sales lines; price changes next, since low stock is judged by the reorder
    points they leave. Every log and table goes to one store. A batch that is complete is not run again.
    """
    store = jobs.open_store(spark, store_root, "all-rules")

    def feed(name: str) -> DataFrame:
        return jobs.write_feed(spark, tables_dir, name)

    def table(name: str) -> DataFrame:
        return jobs.base_table(spark, tables_dir, name)

    if not store.is_committed("sales_order_detail_current", batch_id):  # the last one written
        jobs.run_employee_delete(store, feed("employee_delete_request"), table("employee"), table("employee_department_history"),
                                 batch_id, "employee_delete_verdicts")
        sellers = emp.with_leaving_time(table("employee"), store.read("employee_archive"))
        jobs.run_price_audit(store, feed("product_change"), table("product"), batch_id)
        product = store.latest_snapshot("product", table("product").schema)
        jobs.run_purchase_orders(store, feed("purchase_order_change"), batch_id, "purchase_order_verdicts")
        jobs.run_schema_monitor(store, jobs.read_feed_strict(spark, tables_dir, "ddl_event"), batch_id)  # read once
        stock = drop_copies(table("product_inventory"), ["product_id", "location_id"])
        jobs.run_sales_lines(store, feed("sales_line_change"), table("sales_order_header"), sellers, stock, product,
                             table("sales_order_detail"), batch_id, order_cols=["stmt_id"])
        jobs.write_current_lines(store, table("sales_order_detail"), batch_id)
    verdicts = None
    for log, name in VERDICT_LOGS.items():
        rows = store.read(log).select(F.lit(name).alias("feed"), *jobs.VERDICT_COLUMNS)
        verdicts = rows if verdicts is None else verdicts.unionByName(rows)
    return verdicts


def price_rollback_job(spark: SparkSession, tables_dir: str, store_root: str | None = None, batch_id: int = 1,
                       actor: str = "corp\\svc_orders", since: dt.datetime = dt.datetime(2026, 4, 1),
                       undone_by: str = "price_rollback", as_of: dt.datetime = dt.datetime(2026, 9, 1)) -> DataFrame:
    """Take back an account's latest price changes; one row per product that gets another price by it.

    The undo is one more statement after all others, by ``undone_by`` at ``as_of``. It passes through the
    price audit as the batch after ``batch_id``, which holds the feed itself (run here if it has not been),
    so it is audited, queued for review where it lowers a price much, and merged into the product table.
    """
    store = jobs.open_store(spark, store_root, "price-rollback")
    changes, product = jobs.read_feed_strict(spark, tables_dir, "product_change"), jobs.base_table(spark, tables_dir, "product")
    jobs.run_price_audit(store, changes, product, batch_id)
    undone = price_ops.undo_changes(changes, actor, since).join(product.select("product_id"), "product_id", "left_semi")
    last = changes.agg(F.max("stmt_id").alias("last"))  # one row
    nothing = F.lit(None).cast("int")
    update = number_rows(undone, ["product_id"], "row_no").crossJoin(F.broadcast(last)).select(
        (F.col("last") + 1).alias("stmt_id"), F.col("row_no").cast("int"), "product_id", F.array(F.lit("list_price")).alias("assigned_columns"),
        F.col("current_price").alias("old_list_price"), F.col("restored_price").alias("new_list_price"),
        nothing.alias("old_reorder_point"), nothing.alias("new_reorder_point"), F.lit(undone_by).alias("actor"),
        F.lit(as_of).cast("timestamp_ntz").alias("stmt_ts"), F.lit(as_of).cast("timestamp_ntz").alias("received_at"))
    jobs.run_price_audit(store, update, product, batch_id + 1)
    return undone


def rejected_sales_resubmit_job(spark: SparkSession, tables_dir: str, store_root: str | None = None, batch_id: int = 1) -> DataFrame:
    """Enter each line of the rejected sales line inserts again, as a statement of its own.

    Batch ``batch_id`` holds the feed itself (run here if it has not been); the lines follow as the next
    batch, numbered after all statements of the feed, against the stock that the first batch left.
    """
    store = jobs.open_store(spark, store_root, "resubmit")
    inserts = jobs.write_feed(spark, tables_dir, "sales_line_change", F.col("op") == "I")
    jobs.sales_line_insert_job(spark, tables_dir, store.root, batch_id, inserts)
    feed = jobs.read_feed_strict(spark, tables_dir, "sales_line_change")
    last = feed.agg(F.coalesce(F.max("stmt_id"), F.lit(0))).first()[0]
    rejected = store.read("statement_verdicts").where((F.col("stmt_id") <= last) & ~F.col("accepted"))
    lines = number_rows(inserts.join(rejected.select("stmt_id", F.col("error_code").alias("first_error_code")), "stmt_id"),
                        ["stmt_id", "row_no"], "new_id", offset=last)
    lines = Scratch(spark, "resubmit").write(lines, "lines")
    again = lines.withColumns({"stmt_id": F.col("new_id"), "row_no": F.lit(1)}).drop("new_id", "first_error_code")
    jobs.run_sales_inserts(store, again, *(jobs.base_table(spark, tables_dir, t) for t in ("sales_order_header", "employee", "product_inventory",
                                                                                        "product", "sales_order_detail")), batch_id + 1)
    verdicts = store.read("statement_verdicts").select(F.col("stmt_id").alias("new_id"), *jobs.VERDICT_COLUMNS[1:])
    return lines.join(verdicts, "new_id").select("stmt_id", "row_no", "first_error_code", *jobs.VERDICT_COLUMNS[1:])


def price_audit_across_alter_job(spark: SparkSession, tables_dir: str, store_root: str | None = None, batch_id: int = 1,
                                 column: str = "temp_col", type_name: str = "int") -> DataFrame:
    """Audit price changes while the stored product table gains a column halfway; returns the table at the end.

    The first half of the statements is one batch, the others run on the altered table as the next one. A
    rerun goes on where the last one ended: the column is added once, and complete batches stay as they are.
    """
    store = jobs.open_store(spark, store_root, "price-audit-alter")
    changes = jobs.read_feed_strict(spark, tables_dir, "product_change")
    numbered = number_rows(changes.select("stmt_id").distinct(), ["stmt_id"], "place")
    half = numbered.count() // 2
    cut = numbered.where(F.col("place") == half).select("stmt_id").first()
    early = F.col("stmt_id") <= F.lit(cut[0]) if cut else F.lit(False)
    if not store.is_committed("product", batch_id):
        jobs.run_price_audit(store, changes.where(early), jobs.base_table(spark, tables_dir, "product"), batch_id)
    if column not in jobs.base_table(spark, tables_dir, "product").columns:
        schema_events.alter_product_table(spark, tables_dir, column, type_name)
    product = jobs.base_table(spark, tables_dir, "product")
    jobs.run_price_audit(store, changes.where(~early), product, batch_id + 1)
    return store.latest_snapshot("product", product.schema)


# Each log's query, and its id, time, actor, subject and message.
LOG_ENTRIES = {
    "price_change_audit": (prices.price_change_audit, "audit_id", "modified_date", "modified_by", "product_id", None),
    "price_review_queue": (prices.price_review_queue, "queue_id", "change_date", "changed_by", "product_id", "review_status"),
    "discount_violation_log": (discount.discount_violation_log, "log_id", "created_date", None, "sales_order_id", "violation_message"),
    "inventory_alert_log": (inventory.inventory_alert_log, "alert_id", "logged_date", None, "product_id", "alert_message"),
    "termination_audit": (employees.termination_audit, "audit_id", "termination_date", "terminated_by", "employee_id", "reason"),
    "purchase_order_error_log": (purchase_orders.purchase_order_error_log, "error_id", "logged_date", None, "purchase_order_id", "error_message"),
    "ddl_event_log": (schema_events.ddl_event_log, "event_log_id", "logged_date", "performed_by", None, "command_text"),
}

AUDIT_TRAIL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY logged_at DESC, log, entry_id DESC) AS BIGINT) AS position, * FROM entries
"""


def log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of all seven logs in one form: log, entry_id, logged_at, actor, subject_id, message."""
    every = None
    for name, (query, entry, time, *rest) in LOG_ENTRIES.items():
        values = [(F.lit(None) if column is None else F.col(column)).cast(kind).alias(alias)
                  for column, alias, kind in zip(rest, ("actor", "subject_id", "message"), ("string", "bigint", "string"))]
        rows = query(spark, tables_dir).select(F.lit(name).alias("log"), F.col(entry).alias("entry_id"), F.col(time).alias("logged_at"), *values)
        every = rows if every is None else every.unionByName(rows)
    return every


# The store's name for each log.
STORED_LOGS = {"price_change_audit": "product_price_audit", "purchase_order_error_log": "order_error_log", "ddl_event_log": "database_event_log"}


def audit_log_archive_job(spark: SparkSession, tables_dir: str, store_root: str | None = None, batch_id: int = 1,
                          keep_from: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Move the rows of all seven logs from before ``keep_from`` into archives by month.

    The logs are appended first, unless the store has them. One row per log and month with archived rows.
    """
    store, moved = jobs.open_store(spark, store_root, "archive"), None
    for name, (query, entry, time, *_) in LOG_ENTRIES.items():
        log = STORED_LOGS.get(name, name)
        if not store.is_committed(log, batch_id):
            store.append(log, query(spark, tables_dir).withColumnRenamed(entry, "_entry"), batch_id, order_cols=["_entry"])
        store.archive(log, time, keep_from)
        rows = (store.archived(log).groupBy(F.lit(name).alias("log"), "month")
                .agg(F.count(F.lit(1)).alias("archived_rows"), F.min(entry).alias("first_id"), F.max(entry).alias("last_id")))
        moved = rows if moved is None else moved.unionByName(rows)
    return moved


def audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything the rules logged as one list, newest first."""
    return newest_of_all(log_entries(spark, tables_dir)).select("position", "log", "entry_id", "logged_at", "actor", "subject_id", "message")
