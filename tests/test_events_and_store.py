"""Schema-change events, the log store and the feed intake (all inputs made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from rowsentry import schemas
from rowsentry.functions.ids import number_rows
from rowsentry.operators.schema_change import add_nullable_column
from rowsentry.sinks.logstore import BatchRefused, LogStore
from rowsentry.sources.tables import SchemaMismatch, feed_intake, read_declared

TS = dt.datetime(2026, 4, 1, 8, 30)


def event(kind, obj="<ObjectName>Orders</ObjectName>", cmd="ALTER TABLE t ADD c INT CHECK (c &lt; 5)"):
    return f"<EVENT_INSTANCE><EventType>{kind}</EventType>{obj}<TSQLCommand><CommandText>{cmd}</CommandText></TSQLCommand></EVENT_INSTANCE>"


def _audit_rows(spark, rows):
    return spark.createDataFrame(rows, "stmt_id bigint, product_id bigint, old_price decimal(19,4), "
                                       "new_price decimal(19,4), modified_by string, modified_date timestamp_ntz")


def test_log_store_ids_retries_and_refusals(spark):
    store = LogStore(spark, tempfile.mkdtemp(prefix="store-", dir=_scratch(spark)))
    first = _audit_rows(spark, [(1, 5, D("1"), D("2"), "a", TS), (2, 5, D("2"), D("3"), "a", TS)])
    second = _audit_rows(spark, [(3, 5, D("3"), D("4"), "b", TS)])
    assert store.append("product_price_audit", first, 1)
    assert store.append("product_price_audit", second, 2)
    assert not store.append("product_price_audit", first, 1)  # a retry adds nothing
    got = sorted((r.audit_id, r.stmt_id) for r in store.read("product_price_audit").collect())
    assert got == [(1, 1), (2, 2), (3, 3)]
    with pytest.raises(BatchRefused):
        store.append("product_price_audit", _audit_rows(spark, [(4, None, D("1"), D("2"), "a", TS)]), 3)
    with pytest.raises(BatchRefused):
        store.append("product_price_audit", _audit_rows(spark, [(4, 5, D("1"), D("2"), "x" * 101, TS)]), 3)
    assert store.read("product_price_audit").count() == 3
    queue = spark.createDataFrame([(9, 5, D("10"), D("1"), "c", TS)],
                                  "stmt_id bigint, product_id bigint, old_price decimal(19,4), "
                                  "new_price decimal(19,4), changed_by string, change_date timestamp_ntz")
    store.append("price_review_queue", queue, 1)  # review_status omitted: takes its default
    assert [r.review_status for r in store.read("price_review_queue").collect()] == ["Pending"]


def _scratch(spark):
    path = spark.conf.get("spark.checkpoint.dir")
    os.makedirs(path, exist_ok=True)
    return path


def test_strict_schema_refuses_other_types(spark):
    path = os.path.join(tempfile.mkdtemp(dir=_scratch(spark)), "feed")
    spark.createDataFrame([(1, "x")], "stmt_id int, row_no string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, schemas.EMPLOYEE_DELETE_REQUEST, "employee_delete_request")


def test_feed_intake_quarantines_inconsistent_statements(spark):
    def row(s, r, op, detail, actor="clerk"):
        return (s, r, op, detail, 1, 1, 1, 1, D("1"), D("0"), "g", TS, actor, TS, TS)
    rows = [row(1, 1, "I", None), row(1, 1, "I", None), row(1, 2, "I", None),   # copy dropped
            row(2, 1, "U", 7), row(2, 2, "U", None),                            # update without id
            row(3, 1, "I", None), row(3, 2, "U", 8),                            # ops disagree
            row(4, 1, "I", None, "a"), row(4, 2, "I", None, "b")]               # actors disagree
    df = spark.createDataFrame(rows, schemas.SALES_LINE_CHANGE)
    keys, cols = schemas.FEEDS["sales_line_change"]
    intake = feed_intake(df, keys, cols, required_when=[(df.op == "U", "sales_order_detail_id")])
    assert sorted((r.stmt_id, r.row_no) for r in intake.rows.collect()) == [(1, 1), (1, 2)]
    assert sorted({r.stmt_id for r in intake.quarantine.collect()}) == [2, 3, 4]
    assert [(r.stmt_id, r.row_no, r.copies) for r in intake.copies.collect()] == [(1, 1, 2)]


def test_uncommitted_attempts_are_invisible(spark):
    root = tempfile.mkdtemp(prefix="store-", dir=_scratch(spark))
    store = LogStore(spark, root)
    rows = _audit_rows(spark, [(1, 5, D("1"), D("2"), "a", TS)])
    # a crashed attempt of batch 1 left files but no commit (made-up leftovers)
    stale = _audit_rows(spark, [(9, 9, D("9"), D("9"), "stale", TS)]).withColumn("audit_id", F.lit(99).cast("bigint"))
    stale.write.parquet(f"{root}/product_price_audit/data/batch_id=1/attempt=crashed")
    assert store.read("product_price_audit").count() == 0
    assert store.append("product_price_audit", rows, 1)
    got = [(r.audit_id, r.stmt_id) for r in store.read("product_price_audit").collect()]
    assert got == [(1, 1)]


def test_numbers_follow_the_order_over_many_partitions(spark, tmp_path):
    """Two million wide rows under adaptive execution: ids are 1..n in order and no row is lost."""
    n = 2_000_000
    rows = (spark.range(0, n, 1, 60).select((F.col("id") * 1_000_003 % n).alias("a"), F.lit("x").alias("b"))
            .withColumn("wide", F.repeat(F.sha2(F.col("a").cast("string"), 256), 2))
            .select(F.when(F.col("a") > 10, (F.col("a") / 7).cast("int")).alias("first"), F.col("a").alias("second"), "wide"))
    got = number_rows(rows, ["first", "second"], "n", 5)
    stats = got.agg(F.count(F.lit(1)), F.count_distinct("n"), F.min("n"), F.max("n"),
                    F.count_if(F.col("n") != F.col("second") + 6)).first()
    assert tuple(stats) == (n, n, 6, n + 5, 0)


def test_log_ids_continue_over_batches(spark, tmp_path):
    store = LogStore(spark, f"{tmp_path}/store")
    for batch in (1, 2):
        rows = spark.range(0, 50_000, 1, 30).select(
            F.col("id").alias("stmt_id"), F.lit(1).alias("row_no"), F.lit(7).cast("bigint").alias("sales_order_id"),
            F.lit(8).cast("bigint").alias("sales_person_id"), F.lit("made up").alias("violation_message"),
            F.lit(0.5).cast("decimal(5,2)").alias("attempted_discount"), F.current_timestamp().cast("timestamp_ntz").alias("created_date"))
        store.append("discount_violation_log", rows, batch)
    log = store.read("discount_violation_log")
    assert tuple(log.agg(F.count(F.lit(1)), F.count_distinct("log_id"), F.max("log_id")).first()) == (100_000,) * 3
