"""Queries without a DuckDB statement, checked against brute-force versions over the tables."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest

from table_helpers import sf_dir
from rowsentry.plans import discount, inventory, prices
from seq_model import replay


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    """got is a member whose ascending rank lies within 0.01 n of ceil(q n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(ranks) and any(abs(r - target) <= 0.01 * n for r in ranks)


def test_quantiles_have_rank_error_within_one_percent(spark):
    base = sf_dir("sf0.01")
    c = duckdb.connect()
    disc = [float(r[0]) for r in c.execute(
        f"SELECT unit_price_discount FROM (SELECT DISTINCT ON (stmt_id, row_no) * FROM "
        f"'{base}/sales_line_change.parquet') WHERE unit_price_discount > 0").fetchall()]
    for r in discount.discount_quantiles(spark, base).collect():
        assert _rank_ok(disc, r.q, r.value), r
    rel = [float((new - old) / old) for old, new in c.execute(
        f"""SELECT old_list_price, new_list_price FROM (SELECT DISTINCT ON (stmt_id, row_no) * FROM
            '{base}/product_change.parquet') WHERE list_contains(assigned_columns, 'list_price')
            AND old_list_price IS NOT NULL AND new_list_price IS NOT NULL AND old_list_price <> new_list_price
            AND old_list_price > 0""").fetchall()]
    got = prices.price_change_quantiles(spark, base).collect()
    assert len(got) == 7 and all(_rank_ok(rel, r.q, r.value) for r in got)


def test_approx_distinct_products_within_five_percent(spark):
    base = sf_dir("sf0.01")
    exact = dict(duckdb.connect().execute(
        f"SELECT CAST(stmt_ts AS DATE), count(DISTINCT product_id) FROM '{base}/sales_line_change.parquet' "
        "WHERE op = 'I' GROUP BY 1").fetchall())
    got = {r.day: r.products for r in inventory.approx_daily_distinct_products(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_sample_takes_at_most_five_violations_per_seller(spark):
    base = sf_dir("sf0.01")
    log = discount.discount_violation_log(spark, base).drop("log_id")
    per_seller = defaultdict(set)
    for r in log.collect():
        per_seller[r.sales_person_id].add(tuple(r))
    sample = discount.sampled_violation_audit(spark, base).select(*log.columns).collect()
    got = defaultdict(set)
    for r in sample:
        got[r.sales_person_id].add(tuple(r))
    assert set(got) == set(per_seller)
    for seller, rows in per_seller.items():
        assert len(got[seller]) == min(5, len(rows)) and got[seller] <= rows
    again = discount.sampled_violation_audit(spark, base).select(*log.columns).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, sample))


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_final_stock_alerts_and_turned_away_demand(spark, sf):
    base = sf_dir(sf)
    c = duckdb.connect()
    lines = c.execute(f"""SELECT DISTINCT ON (stmt_id, row_no) stmt_id, product_id, order_qty, sales_order_id,
        unit_price_discount FROM '{base}/sales_line_change.parquet' WHERE op = 'I'""").fetchall()
    inv = c.execute(f"""SELECT DISTINCT ON (product_id, location_id) product_id, location_id, quantity
        FROM '{base}/product_inventory.parquet'""").fetchall()
    sellers = dict(c.execute(f"SELECT sales_order_id, sales_person_id FROM '{base}/sales_order_header.parquet' "
                             "WHERE sales_person_id IS NOT NULL").fetchall())
    titles = dict(c.execute(f"SELECT business_entity_id, job_title FROM '{base}/employee.parquet'").fetchall())
    reorder = dict(c.execute(f"SELECT product_id, reorder_point FROM '{base}/product.parquet' "
                             "WHERE reorder_point IS NOT NULL").fetchall())
    from seq_model import violates
    stmts, bad = defaultdict(list), set()
    for s, p, q, o, d in lines:
        stmts[s].append((p, q))
        if violates(d, sellers.get(o), titles):
            bad.add(s)
    floor = defaultdict(lambda: None)
    for p, _, q in inv:
        floor[p] = q if floor[p] is None else min(floor[p], q)
    verdicts = replay(stmts, dict(floor), bad)
    used = defaultdict(int)
    for s, code in verdicts.items():
        if code is None:
            for p, q in stmts[s]:
                used[p] += q
    final = {(p, loc): q - used[p] for p, loc, q in inv}
    got = {(r.product_id, r.location_id): r.quantity for r in inventory.final_inventory(spark, base).collect()}
    assert got == final
    low = {k for k, q in final.items() if k[0] in reorder and q < reorder[k[0]]}
    assert {(r.product_id, r.location_id) for r in inventory.low_stock_alerts(spark, base).collect()} == low
    turned = defaultdict(lambda: [set(), 0])
    for s, code in verdicts.items():
        if code == 53000:
            for p, q in stmts[s]:
                turned[p][0].add(s)
                turned[p][1] += q
    got = {r.product_id: (r.rejected_statements, r.rejected_qty)
           for r in inventory.shortage_demand_by_product(spark, base).collect()}
    assert got == {p: (len(v[0]), v[1]) for p, v in turned.items()}


def test_sales_line_upsert(spark):
    from rowsentry.plans import feeds
    base = sf_dir("sf0.001")
    c = duckdb.connect()
    for name in ("sales_line_change", "sales_order_header", "employee"):
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM '{base}/{name}.parquet'")
    accepted_updates = {r[0] for r in c.execute(
        f"SELECT stmt_id FROM ({discount.DISCOUNT_UPDATE_GATE_SQL}) WHERE accepted").fetchall()}
    stored = {r[0]: list(r) for r in c.execute(
        f"SELECT * FROM '{base}/sales_order_detail.parquet'").fetchall()}
    updates = c.execute("""SELECT DISTINCT stmt_id, row_no, sales_order_detail_id, order_qty, unit_price,
        unit_price_discount, special_offer_id, modified_date FROM sales_line_change WHERE op = 'U'
        ORDER BY stmt_id, row_no""").fetchall()
    for s, _, detail, qty, price, disc, offer, modified in updates:
        if s in accepted_updates and detail in stored:
            row = stored[detail]
            row[2], row[5], row[6], row[4], row[8] = qty, price, disc, offer, modified
    inserted = {r.stmt_id for r in inventory.sales_line_replay(spark, base).collect() if r.accepted}
    new_lines = c.execute("SELECT DISTINCT stmt_id, row_no FROM sales_line_change WHERE op = 'I'").fetchall()
    want_new = sorted((s, r) for s, r in new_lines if s in inserted)
    got = feeds.sales_line_upsert(spark, base).collect()
    kept = {r.stored_detail_id: [r.sales_order_detail_id, r.sales_order_id, r.order_qty, r.product_id,
                                 r.special_offer_id, r.unit_price, r.unit_price_discount, r.rowguid,
                                 r.modified_date] for r in got if r.stored_detail_id is not None}
    assert kept == stored
    added = [r for r in got if r.stored_detail_id is None]
    assert sorted((r.origin_stmt_id, r.origin_row_no) for r in added) == want_new
    ids = [r.sales_order_detail_id for r in added]
    assert len(set(ids)) == len(ids) and min(ids, default=max(stored) + 1) > max(stored)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_chunked_price_versions_equal_per_product_windows(spark, sf):
    from rowsentry.operators import prices as price_ops
    from rowsentry.plans.common import Tables
    t = Tables(spark, sf_dir(sf))
    cols = ["product_id", "version", "list_price", "valid_from", "valid_to"]
    plain = price_ops.price_versions(t.product, t.product_change, chunks=1)
    chunked = price_ops.price_versions(t.product, t.product_change, chunks=64)
    assert sorted(map(tuple, plain.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, chunked.select(*cols).collect()), key=repr)
