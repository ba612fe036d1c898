"""The order-dependent rules agree with plain sequential models over the whole tables."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest

from table_helpers import sf_dir
from rowsentry.operators import inventory as inv
from rowsentry.plans import employees, inventory
from rowsentry.plans.common import Tables
from seq_model import deletions, replay, violates


def _load(base):
    c = duckdb.connect()
    lines = c.execute(f"""SELECT DISTINCT ON (stmt_id, row_no) stmt_id, product_id, order_qty, sales_order_id,
        unit_price_discount FROM '{base}/sales_line_change.parquet' WHERE op = 'I'""").fetchall()
    floor = dict(c.execute(f"""SELECT product_id, min(quantity) FROM (SELECT DISTINCT ON (product_id, location_id) *
        FROM '{base}/product_inventory.parquet') GROUP BY 1""").fetchall())
    sellers = dict(c.execute(f"SELECT sales_order_id, sales_person_id FROM '{base}/sales_order_header.parquet' "
                             "WHERE sales_person_id IS NOT NULL").fetchall())
    titles = dict(c.execute(f"SELECT business_entity_id, job_title FROM '{base}/employee.parquet'").fetchall())
    stmts, bad = defaultdict(list), set()
    for s, p, q, o, d in lines:
        stmts[s].append((p, q))
        if violates(d, sellers.get(o), titles):
            bad.add(s)
    return stmts, floor, bad


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_replays_match_sequential_model(spark, sf):
    base = sf_dir(sf)
    stmts, floor, bad = _load(base)
    want_stock = replay(stmts, floor)
    got = {r.stmt_id: r.error_code for r in inventory.stock_replay(spark, base).collect()}
    assert got == want_stock
    want_both = replay(stmts, floor, bad)
    got = {r.stmt_id: r.error_code for r in inventory.sales_line_replay(spark, base).collect()}
    assert got == want_both


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_arrival_order_replay_matches_sequential_model(spark, sf):
    base = sf_dir(sf)
    stmts, floor, bad = _load(base)
    c = duckdb.connect()
    arrival = dict(c.execute(f"SELECT stmt_id, min(received_at) FROM '{base}/sales_line_change.parquet' "
                             "WHERE op = 'I' GROUP BY 1").fetchall())
    order = sorted(stmts, key=lambda s: (arrival[s], s))
    ranked = replay({i: stmts[s] for i, s in enumerate(order)}, floor,
                    {i for i, s in enumerate(order) if s in bad})
    want = {order[i]: code for i, code in ranked.items()}
    got = {r.stmt_id: r.error_code for r in inventory.sales_line_replay_by_arrival(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_replay_rounds_match_sequential_model(spark, sf):
    """With no single-task finish allowed, the bound-narrowing rounds alone settle every statement."""
    base = sf_dir(sf)
    stmts, floor, _ = _load(base)
    t = Tables(spark, base)
    lines = inventory.insert_lines(t)
    replayed = inv.replay_stock(inv.statement_demand(lines), inv.stock_floor(t.inventory()), run_lines=7)
    got = {r.stmt_id: r.error_code for r in inv.stock_verdicts(replayed).collect()}
    assert got == replay(stmts, floor)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_employee_deletions_match_sequential_model(spark, sf):
    base = sf_dir(sf)
    c = duckdb.connect()
    req = defaultdict(set)
    for s, e in c.execute(f"SELECT stmt_id, business_entity_id FROM '{base}/employee_delete_request.parquet'").fetchall():
        req[s].add(e)
    emps = {r[0] for r in c.execute(f"SELECT business_entity_id FROM '{base}/employee.parquet'").fetchall()}
    active = {r[0] for r in c.execute(f"SELECT business_entity_id FROM '{base}/employee_department_history.parquet' "
                                      "WHERE end_date IS NULL").fetchall()}
    want_v, want_removed = deletions(req, emps, active)
    got_v = {r.stmt_id: r.accepted for r in employees.employee_delete_gate(spark, base).collect()}
    assert got_v == want_v
    got_removed = {r.employee_id: r.stmt_id for r in employees.employee_archive(spark, base).collect()}
    assert got_removed == want_removed


def test_alert_log_and_verdicts_by_arrival(spark):
    base = sf_dir("sf0.001")
    stmts, floor, bad = _load(base)
    codes = replay(stmts, floor, bad)
    log = sorted(inventory.inventory_alert_log(spark, base).collect(), key=lambda r: r.alert_id)
    assert [r.alert_id for r in log] == list(range(1, len(log) + 1))
    short = [r for r in log if r.stmt_id is not None]
    assert log[:len(short)] == short and [(r.stmt_id, r.row_no) for r in short] == sorted((r.stmt_id, r.row_no) for r in short)
    assert len(short) == sum(len(stmts[s]) for s, code in codes.items() if code == 53000)
    low = [(r.product_id, r.location_id, r.current_quantity, r.reorder_point) for r in log[len(short):]]
    want = inventory.low_stock_alerts(spark, base).select("product_id", "location_id", "current_quantity", "reorder_point")
    assert low == sorted(map(tuple, want.collect()))
    alone = replay(stmts, floor)
    rows = inventory.stock_replay_by_arrival(spark, base).collect()
    assert {(r.stmt_id, r.product_id) for r in rows} == {(s, p) for s, lines in stmts.items() for p, _ in lines}
    assert all(r.accepted_in_stmt_order == (alone[r.stmt_id] is None) for r in rows)
