"""Intake, numbering and discount medians move no more rows than they need."""

from __future__ import annotations

import random
from statistics import median_low

from pyspark.sql import functions as F

from table_helpers import sf_dir
from rowsentry.functions.ids import number_rows
from rowsentry.operators.discount import discount_gate
from rowsentry.operators.gate import first_rejection
from rowsentry.plans import feeds, inventory, jobs, shared_state
from rowsentry.plans.discount import _medians
from rowsentry.sinks.logstore import LogStore
from rowsentry.sources.tables import drop_copies, feed_intake


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_intake_shuffles_whole_rows_once(spark):
    # made-up rows: statement 2 has two actors, and one row of statement 1 came twice
    feed = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 2, "a"), (2, 1, "a"), (2, 2, "b")], "stmt_id long, row_no int, actor string")
    intake = feed_intake(feed, ["stmt_id", "row_no"], ["actor"])
    assert _shuffles(intake.rows) == _shuffles(intake.quarantine) == 1
    assert sorted(map(tuple, intake.rows.collect())) == [(1, 1, "a"), (1, 2, "a")]
    assert sorted(map(tuple, intake.quarantine.collect())) == [(2, 1, "a"), (2, 2, "b")]


def test_few_rows_are_numbered_without_ranges(spark):
    numbered = number_rows(spark.createDataFrame([(i * 7 % 50,) for i in range(50)], "k long"), ["k"], "id", offset=3)
    assert "Join" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert {r.k: r.id for r in numbered.collect()} == {k: k + 4 for k in range(50)}


def test_numbered_ranges_are_shuffled_once(spark):
    numbered = number_rows(spark.range(0, 900, 1, 5).select((F.col("id") * 7 % 900).alias("k")), ["k"], "id", offset=3, partitions=4)
    assert _shuffles(numbered) == 1  # the sizes of the ranges; the rows lie in order already
    assert {r.k: r.id for r in numbered.collect()} == {k: k + 4 for k in range(900)}


def test_whole_rows_are_not_aggregated_to_drop_copies(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, None, "b"), (1, None, "b"), (2, 1, "a")], "stmt_id long, row_no int, actor string")
    kept = drop_copies(rows, ["stmt_id", "row_no"])
    assert "Aggregate" not in kept._jdf.queryExecution().executedPlan().toString() and _shuffles(kept) == 1
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, 1, "a"), (1, None, "b"), (2, 1, "a")]


def test_verdicts_of_two_rules_are_joined(spark):
    verdict = "stmt_id long, accepted boolean, error_code int, error_message string"
    first = spark.createDataFrame([(1, True, None, None), (2, False, 51000, "discount"), (3, True, None, None)], verdict)
    second = spark.createDataFrame([(1, False, 53000, "stock"), (3, True, None, None)], verdict)
    both = first_rejection(first, second)
    assert "Aggregate" not in both._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, both.collect())) == [(1, False, 53000, "stock"), (2, False, 51000, "discount"), (3, True, None, None)]


def test_medians_come_from_counted_values(spark):
    rng = random.Random(2)
    values = {g: [rng.randint(0, 9) / 10 for _ in range(g * 3 + 1)] for g in range(12)}
    counts = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g int, v double").groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    assert {r.g: r.m for r in _medians(counts, "g", "v", "m").collect()} == {g: median_low(vs) for g, vs in values.items()}


def test_jobs_drop_the_copies_of_sales_lines_once(spark, monkeypatch):
    shuffles = []

    def judged(store, lines, *_, **__):
        shuffles.append(_shuffles(lines))

    for run in ("run_sales_inserts", "run_sales_lines"):
        monkeypatch.setattr(jobs, run, judged)
    for run in ("run_employee_delete", "run_price_audit", "run_purchase_orders", "run_schema_monitor", "write_current_lines"):
        monkeypatch.setattr(jobs, run, lambda *_: None)
    monkeypatch.setattr(LogStore, "latest_snapshot", lambda *_: None)
    jobs.sales_line_insert_job(spark, sf_dir("sf0.001"))
    shared_state.all_rules_job(spark, sf_dir("sf0.001"))
    assert shuffles == [0, 0]


def test_stored_lines_are_shuffled_with_their_verdicts_only(spark, monkeypatch):
    found = []

    def stored(base, inserts):
        found.append(_shuffles(inserts))
        return base.withColumns({"stmt_id": F.lit(1), "row_no": F.lit(1)}).limit(0)

    monkeypatch.setattr(jobs, "new_stored_lines", stored)
    monkeypatch.setattr(feeds, "sales_replay", lambda t: spark.range(9).select(F.col("id").alias("stmt_id"), F.lit(False).alias("accepted")))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feeds.sales_line_upsert(spark, sf_dir("sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == [2]  # the lines and the rejected statements, no further one to drop copies


def test_alerts_and_replay_share_the_lines_without_copies(spark, monkeypatch):
    found = []

    def replay(lines, header, employee, _):
        found.append(_shuffles(lines))
        return discount_gate(lines, header, employee)

    monkeypatch.setattr(inventory, "replay_inserts", replay)
    inventory.inventory_alert_log(spark, sf_dir("sf0.001"))
    assert found == [0]


def test_discount_limits_are_spread_over_stored_sums(spark, monkeypatch):
    found = []

    def short(demand, _):
        found.append(_shuffles(demand))
        return demand.select("stmt_id").limit(0)

    monkeypatch.setattr(inventory.ops, "short_statements", short)
    inventory.discount_limit_backtest(spark, sf_dir("sf0.001"))
    assert found == [0]
