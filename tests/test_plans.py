"""Physical plans keep the properties the engine relies on at scale."""

from __future__ import annotations

import contextlib
import io

from table_helpers import sf_dir
from rowsentry.operators import inventory as stock
from rowsentry.operators.discount import find_violations
from rowsentry.plans import discount, employees, inventory
from rowsentry.plans.common import Tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_discount_filter_reaches_the_scan_and_columns_are_pruned(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    text = plan_text(find_violations(discount._high_lines(t), t.sales_order_header, t.employee))
    assert "GreaterThan(unit_price_discount,0.3000)" in text
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("rowguid" not in s for s in scans)


def test_copy_removal_and_deletion_rules_use_hash_aggregation(spark):
    base = sf_dir("sf0.01")
    for df in (employees.termination_audit(spark, base), inventory.stock_check(spark, base)):
        assert "SortAggregate" not in plan_text(df)


def test_insert_filter_reaches_the_scan(spark):
    text = plan_text(inventory.stock_check(spark, sf_dir("sf0.01")))
    assert "EqualTo(op,I)" in text


def test_a_replay_round_shuffles_the_lines_once_before_they_are_judged(spark):
    lines = spark.createDataFrame([(s, s % 3, 2, 9, 0, False, False) for s in range(30)],
                                  "stmt_id long, product_id long, d long, s long, status int, fits boolean, alone boolean")
    judged = stock._narrowed(stock._in_runs(lines, None, None), ["stmt_id"])
    assert judged._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert judged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert judged.count() == 30
