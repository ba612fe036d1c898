"""Jobs go through a stored feed once for each thing they need from it."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from table_helpers import sf_dir
from rowsentry.functions.materialize import Scratch
from rowsentry.operators.gate import statement_verdicts
from rowsentry.operators.inventory import short_statements
from rowsentry.plans import shared_state


@pytest.fixture
def scans(spark, monkeypatch):
    """How often the plans of intermediate tables read each stored table, by the last part of its path."""
    found, write = Counter(), Scratch.write

    def counted(self, df, name, long_rows=False):
        found.update(re.findall(r"FileScan parquet .*?/([^/\]]+)\]", df._jdf.queryExecution().executedPlan().toString()))
        return write(self, df, name, long_rows)

    monkeypatch.setattr(Scratch, "write", counted)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield found
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_resubmitted_lines_come_from_the_stored_inserts(spark, scans):
    shared_state.rejected_sales_resubmit_job(spark, sf_dir("sf0.001"))
    assert scans["sales_line_change.parquet"] == 1
    # violations, stock demand, verdicts, new stock, alerts, accepted lines and the lines entered again
    assert scans["sales_line_change"] == 7


def test_verdicts_carry_the_time_of_their_statement(spark):
    noon = dt.datetime(2026, 5, 1, 12)
    lines = spark.createDataFrame([(1, noon), (1, noon), (2, None), (3, None), (3, noon)], "stmt_id long, stmt_ts timestamp_ntz")
    rejected = spark.createDataFrame([(2,), (2,), (9,)], "stmt_id long")
    timed = statement_verdicts(lines, rejected, (51000, "no"), timed=True)
    assert sorted(map(tuple, timed.collect())) == [(1, True, None, None, noon), (2, False, 51000, "no", None), (3, True, None, None, noon)]
    assert sorted(map(tuple, statement_verdicts(lines, rejected, (51000, "no")).collect())) == [r[:4] for r in sorted(map(tuple, timed.collect()))]


def test_all_rules_share_the_violations_and_the_named_employees(spark, scans):
    shared_state.all_rules_job(spark, sf_dir("sf0.001"))
    # violations of all lines; demand, verdicts, new stock, alerts and accepted lines of the inserts; verdicts of the updates
    assert scans["sales_line_change"] == 7
    assert scans["employee_delete_request"] == 2  # employees named and verdicts
    assert scans["purchase_order_change"] == 4  # statements, bad rows, error log and accepted orders


def test_first_round_is_laid_out_by_the_counts_of_products(spark, scans):
    rows = [(s, p, None if s == 7 else 1) for s in range(30) for p in range(4)] + [(30, None, 5), (31, 9, 5)]
    demand = spark.createDataFrame(rows, "stmt_id long, product_id long, demand long")
    floor = spark.createDataFrame([(p, 10) for p in range(4)], "product_id long, stock long")
    short = short_statements(demand, floor, run_lines=50)
    assert {r.stmt_id for r in short.collect()} == set(range(11, 30))  # ten statements take all; the one without demand takes nothing
    assert scans["lines"] == 1
    assert short_statements(demand.limit(0), floor).count() == 0
