"""Tables that queries write besides their result, and the refusal of files that differ from the declaration."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowsentry import schemas
from rowsentry.functions.materialize import new_folder
from rowsentry.plans import employees, feeds, inventory, prices, purchase_orders, schema_events
from rowsentry.operators.schema_change import ColumnExists
from rowsentry.plans import discount
from rowsentry.sources.tables import SchemaMismatch, read_declared, read_table, table_path
from table_helpers import sf_dir


@pytest.mark.parametrize("change", [
    lambda df: df.drop("freight"),
    lambda df: df.withColumn("note", F.lit("x")),
    lambda df: df.withColumn("freight", F.col("freight").cast("decimal(12,4)")),
], ids=["missing column", "extra column", "other precision"])
def test_one_differing_file_beside_a_good_one_is_refused(spark, change):
    good = read_table(spark, sf_dir("sf0.001"), "purchase_order_change").limit(3)
    folder = new_folder(spark, "test-feed")
    good.write.parquet(folder)
    assert read_declared(spark, folder, schemas.PURCHASE_ORDER_CHANGE, "orders").count() == 3
    change(good).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, folder, schemas.PURCHASE_ORDER_CHANGE, "orders")


def test_snapshots_hold_the_whole_tables(spark):
    base = sf_dir("odd")
    for query, table in [(prices.product_price_upsert, "product"), (employees.employee_delete_apply, "employee")]:
        folder = new_folder(spark, "test-snapshot")
        result = query(spark, base, folder)
        stored = spark.read.parquet(folder)
        assert stored.columns == read_table(spark, base, table).columns
        assert Counter(stored.select(*result.columns).collect()) == Counter(result.collect())


def test_intakes_write_quarantine_and_copies(spark):
    base = sf_dir("odd")
    for query, name in [(feeds.sales_line_feed_intake, "sales_line_change"),
                        (purchase_orders.purchase_order_feed_intake, "purchase_order_change")]:
        folder = new_folder(spark, "test-intake")
        kept = query(spark, base, folder).count()
        aside = spark.read.parquet(f"{folder}/quarantine").count()
        dropped = spark.read.parquet(f"{folder}/copies").agg(F.sum(F.col("copies") - 1)).first()[0] or 0
        assert kept + aside + dropped == read_table(spark, base, name).count()


def test_altered_table_shows_up_in_the_event_log(spark):
    base, folder = sf_dir("sf0.001"), new_folder(spark, "test-alter")
    for name in ("product", "ddl_event"):
        read_table(spark, base, name).write.parquet(table_path(folder, name))
    before = schema_events.ddl_event_log(spark, folder).collect()
    table = schema_events.alter_product_table(spark, folder, "colour", "string", "clerk")
    assert table.columns[-1] == "colour" and table.where(F.col("colour").isNotNull()).count() == 0
    after = schema_events.ddl_event_log(spark, folder).collect()
    (new,) = set(after) - set(before)
    assert len(after) == len(before) + 1
    assert (new.event_type, new.object_name, new.performed_by) == ("ALTER_TABLE", "product", "clerk")
    assert "colour" in new.command_text
    with pytest.raises(ColumnExists):
        schema_events.alter_product_table(spark, folder, "colour", "string", "clerk")
    assert schema_events.ddl_event_log(spark, folder).count() == len(after)


def test_reports_count_the_rows_of_their_logs(spark):
    base = sf_dir("sf0.001")
    log = schema_events.ddl_event_log(spark, base).collect()
    got = {(r.object_name, r.event_type): r.events for r in schema_events.schema_events_by_object(spark, base).collect()}
    assert got == Counter((r.object_name, r.event_type) for r in log)
    verdicts = [inventory.sales_line_replay, discount.discount_update_gate, purchase_orders.purchase_order_gate,
                employees.employee_delete_gate]
    want = Counter(r.error_code for q in verdicts for r in q(spark, base).collect() if not r.accepted)
    got = Counter()
    for r in feeds.daily_rule_rejections(spark, base).collect():
        got[r.error_code] += r.rejected_statements
    assert got == want
