"""Whole batch jobs: read a feed with its declared schema, apply a rule set, and write
the logs and new table snapshots to a log store. Every job is idempotent per
``batch_id``: a rerun of a committed batch writes nothing, a failed batch is redone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry import schemas
from rowsentry.functions.materialize import Scratch
from rowsentry.operators import discount as disc
from rowsentry.operators import employees as emp
from rowsentry.operators import inventory as inv
from rowsentry.operators import prices
from rowsentry.operators import purchase_orders as po
from rowsentry.operators import schema_events as ddl
from rowsentry.operators.gate import split_by_verdict
from rowsentry.plans.inventory import replay_inserts
from rowsentry.session import apply_engine_conf, shared_dir
from rowsentry.sinks.logstore import LogStore
from rowsentry.sources.tables import drop_copies, feed_intake, read_declared, table_path

VERDICT_COLUMNS = ["stmt_id", "accepted", "error_code", "error_message"]


def open_store(spark: SparkSession, store_root: str | None, job: str) -> LogStore:
    """The job's log store; without a root, a new run folder under the shared folder."""
    apply_engine_conf(spark)
    root = store_root or f"{shared_dir(spark)}/rowsentry-runs/{job}-{uuid.uuid4().hex}"
    return LogStore(spark, root)


def read_feed_strict(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A feed read with its declared schema (refusing other files), copies dropped."""
    keys, _ = schemas.FEEDS[name]
    df = read_declared(spark, table_path(tables_dir, name), schemas.TABLES[name], name)
    return drop_copies(df, keys)


def write_feed(spark: SparkSession, tables_dir: str, name: str, where: Column | None = None) -> DataFrame:
    """A feed as ``read_feed_strict`` gives it, written once: a job with many outputs would drop its copies for each."""
    feed = read_feed_strict(spark, tables_dir, name)
    return Scratch(spark, "feed").write(feed if where is None else feed.where(where), name)


def base_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, name), schemas.TABLES[name], name)


def _unjudged(store: LogStore, feed: DataFrame, batch_id: int, verdicts: str = "statement_verdicts") -> DataFrame:
    """Feed rows of statements no earlier batch has judged (redelivered statements drop out)."""
    if not store.commits(verdicts):
        return feed
    seen = store.keys_in_range(verdicts, feed, ["stmt_id"], batch_id)
    return feed.join(seen, "stmt_id", "left_anti")


# ---- prices ------------------------------------------------------------------------------
def run_price_audit(store: LogStore, changes: DataFrame, product_base: DataFrame, batch_id: int) -> None:
    """One batch of product changes: audit log, review queue and the product table.

    The product table is kept as the stored base joined with a merge state holding,
    per product and column, the last assignment (stmt_id, row_no, value). Merging a
    batch into the state is one aggregation, so statements that arrive late still
    apply in stmt_id order.
    """
    keys = ["stmt_id", "product_id"]
    store.append("product_price_audit", prices.audit_rows(changes), batch_id, unique_keys=keys)
    store.append("price_review_queue", prices.review_rows(changes), batch_id, unique_keys=keys)
    previous = store.latest_snapshot("product_merge_state", prices.MERGE_STATE, before=batch_id)
    state = prices.merge_state(changes, previous)
    store.write_snapshot("product_merge_state", state, batch_id)
    store.write_snapshot("product", prices.apply_merge_state(product_base, state), batch_id)


def price_audit_job(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                    batch_id: int = 1) -> DataFrame:
    """Audit log, review queue and product table from the product change feed."""
    store = open_store(spark, store_root, "price-audit")
    changes = read_feed_strict(spark, tables_dir, "product_change")
    run_price_audit(store, changes, base_table(spark, tables_dir, "product"), batch_id)
    return store.read("product_price_audit")


# ---- employees ------------------------------------------------------------------------------
def run_employee_delete(store: LogStore, requests: DataFrame, employee_base: DataFrame, history: DataFrame,
                        batch_id: int, verdict_log: str = "statement_verdicts") -> DataFrame:
    """One batch of deletion requests against the employee table left by earlier batches."""
    spark = requests.sparkSession
    requests = _unjudged(store, requests, batch_id, verdict_log)
    employee = store.latest_snapshot("employee", schemas.EMPLOYEE, before=batch_id) or employee_base
    # Each output below runs a few jobs; they read the outcome once written.
    scratch = Scratch(spark, "employee-delete")
    resolved = emp.resolve_deletions(requests, employee, history, scratch)
    verdicts = scratch.write(resolved.verdicts, "verdicts")
    out = emp.DeletionOutcome(verdicts, resolved.removed, scratch.write(resolved.prevented, "prevented"))
    store.append("termination_audit", emp.prevented_audit(out).unionByName(emp.completed_audit(out)), batch_id)
    store.append("employee_archive", emp.archive_rows(out, employee), batch_id)
    store.write_snapshot("employee", emp.remaining_employees(out, employee), batch_id)
    store.append(verdict_log, verdicts, batch_id)
    return verdicts


def employee_delete_job(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                        batch_id: int = 1) -> DataFrame:
    """Judge deletion statements, archive and audit, and write the new employee table."""
    store = open_store(spark, store_root, "employee-delete")
    run_employee_delete(store, read_feed_strict(spark, tables_dir, "employee_delete_request"),
                        base_table(spark, tables_dir, "employee"),
                        base_table(spark, tables_dir, "employee_department_history"), batch_id)
    return store.read("statement_verdicts").select(*VERDICT_COLUMNS)


# ---- purchase orders ----------------------------------------------------------------------
def run_purchase_orders(store: LogStore, orders: DataFrame, batch_id: int,
                        verdict_log: str = "statement_verdicts") -> DataFrame:
    """One batch of purchase order statements: verdicts, error log and stored orders."""
    orders = _unjudged(store, orders, batch_id, verdict_log)
    scratch = Scratch(orders.sparkSession, "purchase-orders")
    verdicts = scratch.write(po.order_gate(orders, timed=True), f"verdicts-{batch_id}")
    errors = po.bad_rows(orders).select("stmt_id", "row_no", "purchase_order_id", "error_message",
                                        F.col("stmt_ts").alias("logged_date"))
    store.append("order_error_log", errors, batch_id)
    accepted, _ = split_by_verdict(orders, verdicts)
    stored = accepted.select("stmt_id", "row_no", *po.STORED_COLUMNS, F.col("stmt_ts").alias("modified_date"))
    store.append("purchase_order_header", stored, batch_id)
    store.append(verdict_log, verdicts, batch_id)
    return verdicts


def purchase_order_insert_job(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                              batch_id: int = 1) -> DataFrame:
    """Validate purchase order statements, log errors and store accepted orders.

    The rows delivered more than once in the batch are recorded in ``feed_copies``.
    """
    store = open_store(spark, store_root, "purchase-orders")
    name = "purchase_order_change"
    raw = read_declared(spark, table_path(tables_dir, name), schemas.TABLES[name], name)
    intake = feed_intake(raw, ["stmt_id", "row_no"], [])
    store.append("feed_copies", intake.copies.withColumn("feed", F.lit(name)), batch_id)
    run_purchase_orders(store, intake.rows, batch_id)
    return store.read("statement_verdicts").select(*VERDICT_COLUMNS)


# ---- schema events --------------------------------------------------------------------------
def run_schema_monitor(store: LogStore, events: DataFrame, batch_id: int) -> None:
    """One batch of schema-change events: log three kinds, quarantine unreadable ones."""
    scratch = Scratch(events.sparkSession, "schema-monitor")
    parsed = scratch.write(ddl.parse_events(events), f"parsed-{batch_id}")
    store.append("database_event_log", ddl.event_log_rows(parsed), batch_id, unique_keys=["event_id"])
    store.append("ddl_event_quarantine", ddl.quarantine(parsed), batch_id, unique_keys=["event_id"])


def schema_event_monitor_job(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                             batch_id: int = 1) -> DataFrame:
    """Parse the event feed, log three kinds of change and quarantine unreadable events."""
    store = open_store(spark, store_root, "schema-monitor")
    run_schema_monitor(store, read_feed_strict(spark, tables_dir, "ddl_event"), batch_id)
    return store.read("database_event_log")


# ---- sales lines ----------------------------------------------------------------------------
def stored_lines(store: LogStore, base: DataFrame) -> DataFrame:
    """The stored lines: the base table plus the lines appended by insert batches."""
    added = store.read("sales_order_detail").select(*schemas.SALES_ORDER_DETAIL.fieldNames())
    return base.unionByName(added)


def new_stored_lines(stored: DataFrame, inserts: DataFrame) -> DataFrame:
    """Accepted insert rows as stored lines with new ids after the largest stored id."""
    from rowsentry.functions.ids import number_rows
    top = stored.agg(F.coalesce(F.max("sales_order_detail_id"), F.lit(0)).alias("_top"))
    numbered = number_rows(inserts, ["stmt_id", "row_no"], "_n")
    return (numbered.crossJoin(F.broadcast(top))  # one-row side
            .withColumn("sales_order_detail_id", F.col("_top") + F.col("_n")))


def apply_updates(stored: DataFrame, updates: DataFrame, last_stmt_col: str | None = None) -> DataFrame:
    """Stored lines with the latest accepted after-image of each updated line.

    The latest image per line is chosen by one aggregation (max over a struct led by
    stmt_id, row_no) and merged with a left join; ids not stored are ignored. ``last_stmt_col`` names a column for the
    statement of that image.
    """
    cols = ["order_qty", "unit_price", "unit_price_discount", "special_offer_id", "modified_date"]
    latest = (updates.groupBy("sales_order_detail_id")
              .agg(F.max(F.struct("stmt_id", "row_no", *cols)).alias("u")))
    merged = stored.join(latest, "sales_order_detail_id", "left")
    return merged.select(*[F.when(F.col("u").isNotNull(), F.col(f"u.{c}")).otherwise(F.col(c)).alias(c)
                           if c in cols else F.col(c) for c in stored.columns],
                         *([F.col("u.stmt_id").alias(last_stmt_col)] if last_stmt_col else []))


def run_sales_inserts(store: LogStore, lines: DataFrame, header: DataFrame, employee: DataFrame,
                      inventory_base: DataFrame, product: DataFrame, stored_base: DataFrame, batch_id: int,
                      order_cols: list[str] | None = None, violations: DataFrame | None = None) -> DataFrame:
    """One batch of sales line inserts against the stock and lines left by earlier batches.

    Statements are judged in ``order_cols`` order (stmt_id for a batch job; arrival
    order for a stream). Writes the violation log, shortage alerts then low-stock
    alerts on the final stock, the new stored lines and the new inventory. ``violations``
    are those of the lines, if they have been stored and logged already.
    """
    spark = lines.sparkSession
    lines = _unjudged(store, lines, batch_id)
    inventory = (store.latest_snapshot("product_inventory", schemas.PRODUCT_INVENTORY, before=batch_id)
                 or inventory_base)
    # What several outputs need is written once: each would go through all lines again.
    scratch = Scratch(spark, "sales-insert")
    if violations is None:
        violations = scratch.write(_violation_rows(lines, header, employee), f"violations-{batch_id}")
        store.append("discount_violation_log", violations, batch_id)
    verdicts = scratch.write(replay_inserts(lines, header, employee, inventory, order_cols, violations, timed=True),
                             f"verdicts-{batch_id}")
    accepted, _ = split_by_verdict(lines, verdicts)
    deducted = scratch.write(inv.deduct(inventory, accepted), f"stock-{batch_id}")
    new_inventory = (inventory.drop("quantity").join(deducted, ["product_id", "location_id"])
                     .select(*schemas.PRODUCT_INVENTORY.fieldNames()))
    store.append("inventory_alert_log", inv.alert_rows(lines, verdicts, deducted, product), batch_id,
                 order_cols=inv.ALERT_ORDER)
    # Accepted lines are appended (ids after the stored table's largest id); the
    # stored table itself is never rewritten: current lines = stored_lines(store, base).
    top = stored_base.agg(F.max("sales_order_detail_id")).first()[0] or 0
    store.append("sales_order_detail", accepted.drop("sales_order_detail_id"), batch_id, id_floor=top)
    store.write_snapshot("product_inventory", new_inventory, batch_id)
    store.append("statement_verdicts", verdicts, batch_id)
    return verdicts


def _violation_rows(lines: DataFrame, header: DataFrame, employee: DataFrame) -> DataFrame:
    return disc.find_violations(lines, header, employee).select(
        "op", "stmt_id", "row_no", "sales_order_id", "sales_person_id",
        F.lit(disc.DISCOUNT_VIOLATION_MESSAGE).alias("violation_message"),
        F.col("unit_price_discount").cast("decimal(5,2)").alias("attempted_discount"),
        F.col("stmt_ts").alias("created_date"))


def sales_line_insert_job(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                          batch_id: int = 1, inserts: DataFrame | None = None) -> DataFrame:
    """Discount and stock rules per insert statement, then store lines, deduct stock and log.

    ``inserts`` are the feed's insert rows from ``write_feed``, if the caller has them.
    """
    store = open_store(spark, store_root, "sales-insert")
    if inserts is None:
        inserts = write_feed(spark, tables_dir, "sales_line_change", F.col("op") == "I")
    run_sales_inserts(store, inserts, base_table(spark, tables_dir, "sales_order_header"),
                      base_table(spark, tables_dir, "employee"),
                      base_table(spark, tables_dir, "product_inventory").dropDuplicates(["product_id", "location_id"]),
                      base_table(spark, tables_dir, "product"), base_table(spark, tables_dir, "sales_order_detail"),
                      batch_id)
    return store.read("statement_verdicts").select(*VERDICT_COLUMNS)


def run_sales_updates(store: LogStore, updates: DataFrame, header: DataFrame, employee: DataFrame,
                      batch_id: int, violations: DataFrame | None = None) -> DataFrame:
    """One batch of sales line update statements: the discount rule on every after-image.

    Violations go to the violation log, verdicts to ``update_verdicts`` and the
    after-images of accepted statements to ``sales_line_update_log`` (a delta of the
    stored lines; ``apply_updates`` merges it, the latest image per line winning).
    Updates never touch stock. ``violations`` are those of the updates, if they have been
    stored and logged already.
    """
    updates = _unjudged(store, updates, batch_id, "update_verdicts")
    scratch = Scratch(updates.sparkSession, "sales-update")
    if violations is None:
        violations = scratch.write(_violation_rows(updates, header, employee), f"violations-{batch_id}")
        store.append("discount_violation_log", violations, batch_id)
    verdicts = scratch.write(disc.discount_gate(updates, header, employee, violations=violations, timed=True),
                             f"verdicts-{batch_id}")
    accepted, _ = split_by_verdict(updates, verdicts)
    # an after-image without a line id names no stored line, so it changes nothing
    store.append("sales_line_update_log", accepted.where(F.col("sales_order_detail_id").isNotNull()), batch_id)
    store.append("update_verdicts", verdicts, batch_id)
    return verdicts


def run_sales_lines(store: LogStore, lines: DataFrame, header: DataFrame, employee: DataFrame,
                    inventory_base: DataFrame, product: DataFrame, stored_base: DataFrame, batch_id: int,
                    order_cols: list[str] | None = None) -> None:
    """One batch with inserts and updates, in arrival order by default; the violations of both are found and logged together."""
    is_insert, is_update = F.col("op") == "I", F.col("op") == "U"
    found = Scratch(lines.sparkSession, "sales-lines").write(_violation_rows(lines, header, employee), f"violations-{batch_id}")
    inserted, updated = found.where(is_insert), found.where(is_update)
    new = _unjudged(store, inserted, batch_id).unionByName(_unjudged(store, updated, batch_id, "update_verdicts"))
    store.append("discount_violation_log", new, batch_id)
    run_sales_inserts(store, lines.where(is_insert), header, employee, inventory_base, product, stored_base, batch_id,
                      order_cols=order_cols or ["received_at", "stmt_id"], violations=inserted)
    run_sales_updates(store, lines.where(is_update), header, employee, batch_id, violations=updated)


def write_current_lines(store: LogStore, base: DataFrame, batch_id: int) -> None:
    """The stored lines after all batches: lines added, and accepted after-images applied."""
    current = apply_updates(stored_lines(store, base), store.read("sales_line_update_log"))
    store.write_snapshot("sales_order_detail_current", current, batch_id)


def sales_line_update_job(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                          batch_id: int = 1) -> DataFrame:
    """Discount rule on update after-images, then apply accepted updates to the stored lines."""
    store = open_store(spark, store_root, "sales-update")
    feed = read_feed_strict(spark, tables_dir, "sales_line_change")
    header = base_table(spark, tables_dir, "sales_order_header")
    employee = base_table(spark, tables_dir, "employee")
    run_sales_updates(store, feed.where(F.col("op") == "U"), header, employee, batch_id)
    write_current_lines(store, base_table(spark, tables_dir, "sales_order_detail"), batch_id)
    return store.read("update_verdicts").select(*VERDICT_COLUMNS)


# ---- audit log in batches ----------------------------------------------------------------------
def append_in_batches(store: LogStore, table: str, rows: DataFrame, batch_col,
                      retry_first: bool = False) -> DataFrame:
    """Append ``rows`` to a log one batch per distinct value of ``batch_col`` (an
    integer-valued column such as a yyyymm month), in ascending order; with
    ``retry_first`` the first batch is appended a second time, which adds nothing."""
    keyed = rows.withColumn("_batch", batch_col.cast("long"))
    batches = [r[0] for r in keyed.select("_batch").distinct().orderBy("_batch").collect()]
    for b in batches:
        store.append(table, keyed.where(F.col("_batch") == b).drop("_batch"), b)
    if retry_first and batches:
        store.append(table, keyed.where(F.col("_batch") == batches[0]).drop("_batch"), batches[0])
    return store.read(table)


def audit_log_append(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The price audit log built month by month (then the first month retried)."""
    store = open_store(spark, store_root, "audit-log")
    changes = read_feed_strict(spark, tables_dir, "product_change")
    month = F.year("modified_date") * 100 + F.month("modified_date")
    return append_in_batches(store, "product_price_audit", prices.audit_rows(changes), month, retry_first=True)
