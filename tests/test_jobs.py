"""Batch jobs write what the queries state, and a rerun of a committed batch adds nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from table_helpers import rows_of, sf_dir
from rowsentry import schemas
from rowsentry.plans import employees, inventory, jobs, prices, purchase_orders, schema_events
from rowsentry.plans.common import Tables
from rowsentry.sinks.logstore import LogStore


def _root(spark):
    path = spark.conf.get("spark.checkpoint.dir")
    os.makedirs(path, exist_ok=True)
    return tempfile.mkdtemp(prefix="job-", dir=path)


def _counts(store, tables):
    return {t: store.read(t).count() for t in tables}


def test_sales_line_insert_job(spark):
    base, root = sf_dir("sf0.001"), _root(spark)
    verdicts = jobs.sales_line_insert_job(spark, base, root)
    assert rows_of(verdicts) == rows_of(inventory.sales_line_replay(spark, base))
    store = LogStore(spark, root)
    logs = ["discount_violation_log", "inventory_alert_log", "sales_order_detail", "statement_verdicts"]
    before = _counts(store, logs)
    jobs.sales_line_insert_job(spark, base, root)  # rerun of batch 1
    assert _counts(store, logs) == before
    accepted = verdicts.where("accepted").count()
    added = store.read("sales_order_detail")
    stored_top = spark.read.parquet(f"{base}/sales_order_detail.parquet").agg(F.max("sales_order_detail_id")).first()[0]
    ids = sorted(r.sales_order_detail_id for r in added.collect())
    lines_of_accepted = (inventory.insert_lines(Tables(spark, base))
                         .join(verdicts.where("accepted"), "stmt_id", "left_semi").count())
    assert accepted > 0 and ids == list(range(stored_top + 1, stored_top + 1 + lines_of_accepted))
    stock = store.latest_snapshot("product_inventory", schemas.PRODUCT_INVENTORY)
    assert rows_of(stock.select("product_id", "location_id", "quantity")) == rows_of(
        inventory.final_inventory(spark, base))
    alerts = store.read("inventory_alert_log")
    low = alerts.where(F.col("stmt_id").isNull()).select("product_id", "location_id", "current_quantity",
                                                         "reorder_point", "alert_message")
    assert rows_of(low) == rows_of(inventory.low_stock_alerts(spark, base))


def test_other_jobs_write_the_query_results(spark):
    base = sf_dir("sf0.01")
    root = _root(spark)
    jobs.price_audit_job(spark, base, root)
    store = LogStore(spark, root)
    product = store.latest_snapshot("product", schemas.PRODUCT).select("product_id", "list_price", "reorder_point",
                                                                        "modified_date")
    assert rows_of(product) == rows_of(prices.product_price_upsert(spark, base))
    assert rows_of(store.read("price_review_queue")) == rows_of(prices.price_review_queue(spark, base))

    root = _root(spark)
    jobs.employee_delete_job(spark, base, root)
    store = LogStore(spark, root)
    assert rows_of(store.latest_snapshot("employee", schemas.EMPLOYEE)) == rows_of(
        employees.employee_delete_apply(spark, base))
    assert rows_of(store.read("termination_audit")) == rows_of(employees.termination_audit(spark, base))

    root = _root(spark)
    jobs.purchase_order_insert_job(spark, base, root)
    store = LogStore(spark, root)
    assert rows_of(store.read("purchase_order_header")) == rows_of(purchase_orders.purchase_order_accept(spark, base))
    assert rows_of(store.read("order_error_log")) == rows_of(purchase_orders.purchase_order_error_log(spark, base))
    raw = spark.read.parquet(f"{base}/purchase_order_change.parquet")
    repeated = raw.groupBy("stmt_id", "row_no").count().where("count > 1")
    assert rows_of(store.read("feed_copies").select("stmt_id", "row_no", "copies")) == rows_of(repeated)

    root = _root(spark)
    log = jobs.schema_event_monitor_job(spark, base, root)
    assert rows_of(log) == rows_of(schema_events.ddl_event_log(spark, base))
    assert rows_of(LogStore(spark, root).read("ddl_event_quarantine")) == rows_of(
        schema_events.ddl_event_quarantine(spark, base))


def test_sales_line_update_job_writes_updated_lines(spark):
    from rowsentry.plans import feeds
    base, root = sf_dir("sf0.01"), _root(spark)
    jobs.sales_line_update_job(spark, base, root)
    store = LogStore(spark, root)
    before = store.read("sales_line_update_log").count()
    jobs.sales_line_update_job(spark, base, root)  # rerun of batch 1
    assert store.read("sales_line_update_log").count() == before
    written = store.latest_snapshot("sales_order_detail_current", schemas.SALES_ORDER_DETAIL)
    merged = (feeds.sales_line_upsert(spark, base).where("stored_detail_id IS NOT NULL")
              .select(*schemas.SALES_ORDER_DETAIL.fieldNames()))
    assert rows_of(written) == rows_of(merged)
