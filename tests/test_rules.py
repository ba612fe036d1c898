"""Rule edge cases on small hand-built rows (names, ids and texts are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from rowsentry import schemas
from rowsentry.functions.ids import number_rows
from rowsentry.operators import discount, employees, prices, purchase_orders
from rowsentry.operators import inventory as inv

TS = dt.datetime(2026, 3, 5, 15, 0, 0)


def lines_df(spark, rows):
    """rows: (stmt_id, row_no, op, sales_order_id, order_qty, product_id, discount)."""
    full = [(s, r, op, None, o, q, p, 1, D("10.0000"), d, "g", TS, "clerk", TS, TS) for s, r, op, o, q, p, d in rows]
    return spark.createDataFrame(full, schemas.SALES_LINE_CHANGE)


def header_df(spark, pairs):
    return spark.createDataFrame(
        [(o, TS, TS, None, 5, False, 1, sp, 1, D("1"), D("1"), D("1"), TS) for o, sp in pairs],
        schemas.SALES_ORDER_HEADER)


def employee_df(spark, pairs):
    return spark.createDataFrame(
        [(e, "123456789", f"u{e}", title, dt.date(1980, 1, 1), "S", "M", dt.date(2010, 1, 1), True, TS)
         for e, title in pairs], schemas.EMPLOYEE)


def test_discount_limits_titles_and_rounding(spark):
    header = header_df(spark, [(1, 10), (2, 11), (3, 12), (4, 13), (5, 14), (6, None), (7, 99), (8, 15)])
    employee = employee_df(spark, [(10, "Sales Representative"), (11, "sales manager "), (12, "SALES MANAGER"),
                                   (13, "Regional Sales Manager"), (14, "Sales Manager "), (15, None)])
    lines = lines_df(spark, [
        (1, 1, "I", 1, 1, 5, D("0.3000")),   # exactly the limit passes
        (2, 1, "I", 1, 1, 5, D("0.3001")),   # just above fails
        (3, 1, "I", 1, 1, 5, D("0.3040")),   # logged as 0.30
        (4, 1, "I", 1, 1, 5, D("0.3050")),   # logged as 0.31
        (5, 1, "I", 2, 1, 5, D("0.9000")),   # trailing-space manager is exempt
        (6, 1, "I", 3, 1, 5, D("0.9000")),   # upper-case manager is exempt
        (7, 1, "I", 4, 1, 5, D("0.9000")),   # regional manager is not
        (8, 1, "I", 5, 1, 5, D("0.9000")),   # a no-break space is not trimmed
        (9, 1, "I", 6, 1, 5, D("0.9000")),   # no seller passes
        (10, 1, "I", 7, 1, 5, D("0.9000")),  # unknown seller passes
        (11, 1, "I", 8, 1, 5, D("0.9000")),  # NULL title passes
        (12, 1, "I", 404, 1, 5, D("0.9000")),  # unknown order passes
        (13, 1, "I", 1, 1, 5, D("0.1000")),  # one bad line of three rejects all three
        (13, 2, "I", 1, 1, 5, D("0.5000")),
        (13, 3, "I", 1, 1, 5, D("0.0000")),
    ])
    log = {(r.stmt_id, r.row_no): r for r in discount.violation_log(
        discount.find_violations(lines, header, employee)).collect()}
    assert set(log) == {(2, 1), (3, 1), (4, 1), (7, 1), (8, 1), (13, 2)}
    assert log[(3, 1)].attempted_discount == D("0.30")
    assert log[(4, 1)].attempted_discount == D("0.31")
    assert sorted(r.log_id for r in log.values()) == [1, 2, 3, 4, 5, 6]
    verdicts = {r.stmt_id: r for r in discount.discount_gate(lines, header, employee).collect()}
    assert {s for s, v in verdicts.items() if not v.accepted} == {2, 3, 4, 7, 8, 13}
    assert verdicts[13].error_code == 51000 and verdicts[1].error_code is None


def test_stock_replay_edge_cases(spark):
    # stock 10, statements of 6, 7, 4: accept, reject, accept (ending at 0);
    # statement 5 is short on product 2 and so takes nothing of product 1.
    floor = spark.createDataFrame([(1, 10), (2, 3)], "product_id bigint, stock long")
    demand = spark.createDataFrame(
        [(1, 1, 6), (2, 1, 7), (3, 1, 4), (4, 1, 0), (5, 1, 1), (5, 2, 5), (6, 3, 99)],
        "stmt_id bigint, product_id bigint, demand long")
    got = {r.stmt_id: r.accepted for r in inv.replay_stock(demand, floor).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: False, 6: True}


def test_stock_check_any_location_and_repeated_products(spark):
    inventory = spark.createDataFrame([(1, 1, 100), (1, 2, 5), (2, 1, 100), (2, 2, 50), (3, 1, 10)],
                                      "product_id bigint, location_id bigint, quantity int")
    lines = lines_df(spark, [(1, 1, "I", 1, 10, 1, D("0")), (2, 1, "I", 1, 10, 2, D("0")),
                             (3, 1, "I", 1, 6, 3, D("0")), (3, 2, "I", 1, 6, 3, D("0")),
                             (4, 1, "I", 1, 10, 3, D("0")), (5, 1, "I", 1, 500, 77, D("0"))])
    got = {r.stmt_id: r.accepted for r in inv.stock_check(lines, inventory).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True, 5: True}
    accepted = lines.where("stmt_id in (2, 4)")
    after = {(r.product_id, r.location_id): r.quantity for r in inv.deduct(inventory, accepted).collect()}
    assert after[(2, 1)] == 90 and after[(2, 2)] == 40 and after[(3, 1)] == 0 and after[(1, 2)] == 5


def test_purchase_order_checks(spark):
    as_of = dt.datetime(2026, 3, 5, 12, 0)
    rows = [  # (stmt, row, order_date, freight, tax)
        (1, 1, dt.datetime(2026, 3, 5, 18, 0), D("5"), D("1")),    # later the same day passes
        (2, 1, dt.datetime(2026, 3, 6, 0, 0), D("5"), D("1")),     # tomorrow 00:00 fails
        (3, 1, dt.datetime(2026, 3, 1), D("0"), D("1")),           # freight 0 fails
        (4, 1, dt.datetime(2026, 3, 1), None, None),               # NULLs pass
        (5, 1, dt.datetime(2026, 4, 1), D("0"), D("-1")),          # all three: date message only
        (6, 1, dt.datetime(2026, 3, 1), D("5"), D("0")),           # tax 0 fails
    ]
    orders = spark.createDataFrame(
        [(s, r, 100 + s, 1, 1, 7, 9, 1, od, None, D("10"), tax, fr, TS, "buyer", as_of, as_of)
         for s, r, od, fr, tax in rows], schemas.PURCHASE_ORDER_CHANGE)
    v = {r.stmt_id: r.accepted for r in purchase_orders.order_gate(orders).collect()}
    assert v == {1: True, 2: False, 3: False, 4: True, 5: False, 6: False}
    msgs = {r.stmt_id: r.error_message for r in purchase_orders.error_log(orders).collect()}
    assert msgs == {2: "Invalid OrderDate (future date).", 3: "Freight must be greater than zero.",
                    5: "Invalid OrderDate (future date).", 6: "TaxAmt must be greater than zero."}
    stored = purchase_orders.accepted_orders(orders, purchase_orders.order_gate(orders)).collect()
    assert sorted(r.purchase_order_id for r in stored) == [1, 2]
    assert {r.order_date for r in stored} == {dt.datetime(2026, 3, 5, 18, 0), dt.datetime(2026, 3, 1)}
    assert {r.modified_date for r in stored} == {as_of}


def test_price_audit_and_review_boundaries(spark):
    def row(s, p, old, new, cols=("list_price",)):
        return (s, 1, p, list(cols), old, new, 1, 1, "pricer", TS, TS)
    changes = spark.createDataFrame([
        row(1, 1, D("100"), D("80")),          # 20% drop: audited, not queued
        row(2, 2, D("100"), D("79.9999")),     # both
        row(3, 3, D("100"), D("110")),         # audited only
        row(4, 4, D("100"), D("100")),         # unchanged: neither
        row(5, 5, None, D("50")),              # NULL -> value: neither
        row(6, 6, D("50"), None),              # value -> NULL: neither
        row(7, 7, D("100"), D("10"), ("reorder_point",)),  # price not assigned: neither
    ], schemas.PRODUCT_CHANGE)
    assert sorted(r.product_id for r in prices.audit_log(changes).collect()) == [1, 2, 3]
    assert [r.product_id for r in prices.review_queue(changes).collect()] == [2]


def test_price_history_versions(spark):
    product = spark.createDataFrame([(1, "BK-1", "bike", D("100"), D("1"), 5, 1, TS, TS)], schemas.PRODUCT)
    t = [dt.datetime(2026, 3, d) for d in (1, 2, 3, 4)]
    changes = spark.createDataFrame([
        (1, 1, 1, ["list_price"], D("100"), D("100"), 1, 1, "a", t[0], t[0]),  # no change
        (2, 1, 1, ["list_price"], D("100"), D("90"), 1, 1, "a", t[1], t[1]),
        (3, 1, 1, ["list_price"], D("90"), None, 1, 1, "a", t[2], t[2]),
        (4, 1, 1, ["list_price"], None, None, 1, 1, "a", t[3], t[3]),          # NULL equals NULL
    ], schemas.PRODUCT_CHANGE)
    want = [(1, D("100.0000"), None, t[1]), (2, D("90.0000"), t[1], t[2]), (3, None, t[2], None)]
    for chunks in (1, 3):  # one window per product, and several
        got = [(r.version, r.list_price, r.valid_from, r.valid_to) for r in prices.price_versions(
            product, changes, chunks=chunks).orderBy("version").collect()]
        assert got == want
    lines = spark.createDataFrame([(1, 1, 1, D("1"), dt.datetime(2026, 3, 2)), (2, 1, 1, D("1"), t[0])],
                                  "stmt_id bigint, row_no int, product_id bigint, unit_price decimal(19,4), "
                                  "stmt_ts timestamp_ntz")
    at = {r.stmt_id: r.list_price_at_sale for r in prices.price_at(lines, prices.price_versions(product, changes))
          .collect()}
    assert at == {1: D("90.0000"), 2: D("100.0000")}


def test_employee_deletion_order_and_audit(spark):
    employee = employee_df(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d")])
    history = spark.createDataFrame([(1, 1, 1, dt.date(2020, 1, 1), None), (1, 2, 1, dt.date(2021, 1, 1), None),
                                     (2, 1, 1, dt.date(2020, 1, 1), dt.date(2021, 1, 1))],
                                    schemas.EMPLOYEE_DEPARTMENT_HISTORY)
    requests = spark.createDataFrame(
        [(10, 1, 1, "hr", TS, TS), (10, 2, 2, "hr", TS, TS),   # active 1 blocks both
         (20, 1, 2, "hr", TS, TS), (20, 2, 99, "hr", TS, TS),  # unknown id does nothing
         (30, 1, 2, "hr", TS, TS), (30, 2, 3, "hr", TS, TS),   # 2 already removed by 20
         (40, 1, 99, "hr", TS, TS)], schemas.EMPLOYEE_DELETE_REQUEST)
    out = employees.resolve_deletions(requests, employee, history)
    assert {r.stmt_id: r.accepted for r in out.verdicts.collect()} == {10: False, 20: True, 30: True, 40: True}
    assert {(r.stmt_id, r.employee_id) for r in employees.prevented_audit(out).collect()} == {(10, 1), (10, 2)}
    assert {(r.stmt_id, r.employee_id) for r in employees.archive_rows(out, employee).collect()} == {(20, 2), (30, 3)}
    assert sorted(r.business_entity_id for r in employees.remaining_employees(out, employee).collect()) == [1, 4]


def test_number_rows_is_consecutive(spark):
    df = spark.range(0, 5000).selectExpr("id * 7 % 5003 AS k").distinct()
    ids = [r.n for r in number_rows(df, ["k"], "n", 10).orderBy("k").collect()]
    assert ids == list(range(11, 11 + df.count()))
