"""Jobs over shared state against plain sequential models, and the list of all logs against DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from rowsentry import schemas
from rowsentry.functions.materialize import new_folder
from rowsentry.operators import prices as price_ops
from rowsentry.operators import review_model
from rowsentry.plans import employees, inventory, prices, purchase_orders, schema_events, shared_state
from rowsentry.sinks.logstore import LogStore
from rowsentry.sources.tables import SchemaMismatch, read_table, table_path
from seq_model import deletions, replay, violates
from table_helpers import assert_same_as_sql, rows_of, sf_dir


def table(name, base, where="true", distinct="*"):
    return duckdb.sql(f"SELECT DISTINCT {distinct} FROM '{base}/{name}.parquet' WHERE {where}").fetchall()


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_all_rules_on_one_state(spark, size):
    base, root = sf_dir(size), new_folder(spark, "test-all-rules")
    got = {(r.feed, r.stmt_id): r.error_code for r in shared_state.all_rules_job(spark, base, root).collect()}

    requests, times = defaultdict(set), {}
    for stmt, person, ts in table("employee_delete_request", base, distinct="stmt_id, business_entity_id, stmt_ts"):
        requests[stmt].add(person)
        times[stmt] = ts
    titles = dict(table("employee", base, distinct="business_entity_id, job_title"))
    active = {r[0] for r in table("employee_department_history", base, "end_date IS NULL", "business_entity_id")}
    verdicts, removed = deletions(requests, set(titles), active)
    sellers = dict(table("sales_order_header", base, "sales_person_id IS NOT NULL", "sales_order_id, sales_person_id"))
    lines, bad, updates = defaultdict(list), set(), set()
    for stmt, _, op, order, product, qty, discount, ts in table(
            "sales_line_change", base, distinct="stmt_id, row_no, op, sales_order_id, product_id, order_qty, unit_price_discount, stmt_ts"):
        lines[stmt].append((product, qty)) if op == "I" else updates.add(stmt)
        seller = sellers.get(order)
        if violates(discount, seller, titles) and not (seller in removed and times[removed[seller]] <= ts):
            bad.add(stmt)
    stock = dict(duckdb.sql(f"SELECT product_id, min(quantity) FROM '{base}/product_inventory.parquet' GROUP BY 1").fetchall())
    want = {("sales_line_change", s): code for s, code in replay(lines, stock, bad).items()}
    want |= {("sales_line_change", s): 51000 if s in bad else None for s in updates}
    want |= {("employee_delete_request", s): None if ok else 54000 for s, ok in verdicts.items()}
    want |= {("purchase_order_change", r.stmt_id): r.error_code for r in purchase_orders.purchase_order_gate(spark, base).collect()}
    assert got == want

    store = LogStore(spark, root)
    logs = ["product_price_audit", "price_review_queue", "discount_violation_log", "inventory_alert_log", "termination_audit", "order_error_log",
            "database_event_log", "employee_archive", "purchase_order_header", "ddl_event_quarantine", "sales_order_detail"]
    before = {log: store.read(log).count() for log in logs}
    assert before["employee_archive"] == len(removed)
    assert rows_of(store.read("termination_audit")) == rows_of(employees.termination_audit(spark, base))
    product = store.latest_snapshot("product", schemas.PRODUCT).select("product_id", "reorder_point")
    low = store.read("inventory_alert_log").where("stmt_id IS NULL").select("product_id", "reorder_point")
    assert low.exceptAll(product.join(low.select("product_id"), "product_id").select("product_id", "reorder_point")).count() == 0
    shared_state.all_rules_job(spark, base, root)
    assert {log: store.read(log).count() for log in logs} == before


def test_sellers_are_known_until_they_leave(spark):
    """A violation by a seller who leaves at noon counts before noon only."""
    noon = dt.datetime(2026, 5, 1, 12)
    lines = spark.createDataFrame([(i, 1, noon + dt.timedelta(hours=i - 1)) for i in range(3)], "stmt_id long, sales_order_id long, stmt_ts timestamp_ntz")
    lines = lines.withColumn("unit_price_discount", F.lit("0.5").cast("decimal(19,4)"))
    header = spark.createDataFrame([(1, 9)], "sales_order_id long, sales_person_id long")
    staff = spark.createDataFrame([(9, "Clerk")], "business_entity_id long, job_title string")
    left = spark.createDataFrame([(9, noon)], "employee_id long, modified_date timestamp_ntz")
    from rowsentry.operators import discount, employees as ops
    assert discount.find_violations(lines, header, ops.with_leaving_time(staff, left)).select("stmt_id").collect() == [(0,)]
    assert discount.find_violations(lines, header, ops.with_leaving_time(staff, left.limit(0))).count() == 3


def undone(changes, actor, since):
    """The undo of each product by going back over its rows."""
    found = {}
    for product, rows in changes.items():
        series = []
        for _, _, old, new, by, ts in sorted(rows, key=lambda r: r[:2], reverse=True):
            if by != actor or ts < since:
                break
            series.append((old, new))
        if series and series[-1][0] != series[0][1]:
            found[product] = (series[0][1], series[-1][0], len(series))
    return found


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_price_rollback(spark, size):
    base, root, since = sf_dir(size), new_folder(spark, "test-rollback"), dt.datetime(2026, 4, 1)
    rows = shared_state.price_rollback_job(spark, base, root).collect()
    changes = defaultdict(list)
    known = {r[0] for r in table("product", base, distinct="product_id")}
    for product, *rest in table("product_change", base, "list_contains(assigned_columns, 'list_price')",
                                "product_id, stmt_id, row_no, old_list_price, new_list_price, actor, stmt_ts"):
        if product in known:
            changes[product].append(rest)
    assert rows and {r.product_id: tuple(r[1:]) for r in rows} == undone(changes, "corp\\svc_orders", since)

    store = LogStore(spark, root)
    audit = store.read("product_price_audit").where("modified_by = 'price_rollback'").collect()
    assert {a.product_id: (a.old_price, a.new_price) for a in audit} == {
        r.product_id: (r.current_price, r.restored_price) for r in rows if None not in (r.current_price, r.restored_price)}
    assert min((a.audit_id for a in audit), default=0) == prices.price_change_audit(spark, base).count() + 1
    now = {r.product_id: r.list_price for r in store.latest_snapshot("product", schemas.PRODUCT).collect()}
    merged = {r.product_id: r.list_price for r in prices.product_price_upsert(spark, base).collect()}
    assert now == merged | {r.product_id: r.restored_price for r in rows}
    before = [store.read(log).count() for log in ("product_price_audit", "price_review_queue")]
    assert shared_state.price_rollback_job(spark, base, root).count() == len(rows)
    assert [store.read(log).count() for log in ("product_price_audit", "price_review_queue")] == before


def test_undo_series_ends_at_other_accounts(spark):
    may = dt.datetime(2026, 5, 1)
    rows = [(1, 1, 1, 10, 8, "me"), (2, 1, 1, 8, 9, "you"), (3, 1, 1, 9, 7, "me"), (3, 2, 1, 7, None, "me"), (4, 1, 2, 5, 5, "me"), (5, 1, 3, 5, 6, "you")]
    changes = spark.createDataFrame([(*r, may, ["list_price"]) for r in rows], "stmt_id long, row_no int, product_id long, old_list_price int, "
                                    "new_list_price int, actor string, stmt_ts timestamp_ntz, assigned_columns array<string>")
    assert [tuple(r) for r in price_ops.undo_changes(changes, "me", may).collect()] == [(1, None, 9, 2)]


def test_audit_trail(spark):
    base, folder = sf_dir("sf0.001"), new_folder(spark, "test-trail")
    shared_state.log_entries(spark, base).write.parquet(folder)
    trail = shared_state.audit_trail(spark, base)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW entries AS SELECT * FROM read_parquet('{folder.removeprefix('file:')}/*.parquet')")
    want = con.execute(shared_state.AUDIT_TRAIL_SQL).fetchall()
    assert sorted(tuple(r) for r in trail.collect()) == sorted(want)
    assert len({r[1] for r in want}) == 7


def test_area_under_the_curve(spark):
    """Against a comparison of all pairs, with many equal scores."""
    import random
    r = random.Random(1)
    rows = [(r.randint(0, 20) / 20, r.random() < 0.4) for _ in range(300)]
    (got,) = review_model.roc_area(spark.createDataFrame(rows, "s double, p boolean"), "s", "p").collect()
    good, bad = [s for s, p in rows if p], [s for s, p in rows if not p]
    want = sum((a > b) + 0.5 * (a == b) for a in good for b in bad) / (len(good) * len(bad))
    assert (got["rows"], got.positives) == (300, len(good)) and abs(got.auc - want) < 1e-12
    (none,) = review_model.roc_area(spark.createDataFrame(rows, "s double, p boolean").where("p"), "s", "p").collect()
    assert none.auc is None
    (quality,) = prices.price_review_outcome_quality(spark, sf_dir("sf0.1")).collect()
    assert quality.held_out_rows < 150 or quality.auc >= 0.65
    pairs = quality.auc * quality.held_out_approved * (quality.held_out_rows - quality.held_out_approved)
    assert abs(2 * pairs - round(2 * pairs)) < 1e-6


def sales(base):
    """Insert statements, opening stock by location, sellers and titles of a folder of tables."""
    lines = defaultdict(list)
    for row in table("sales_line_change", base, "op = 'I'", "stmt_id, row_no, product_id, order_qty, sales_order_id, unit_price_discount, unit_price"):
        lines[row[0]].append(row[1:])
    stock = {r[:2]: r[2] for r in table("product_inventory", base, distinct="product_id, location_id, quantity")}
    sellers = dict(table("sales_order_header", base, "sales_person_id IS NOT NULL", "sales_order_id, sales_person_id"))
    return lines, stock, sellers, dict(table("employee", base, distinct="business_entity_id, job_title"))


def floor_of(stock):
    least = {}
    for (product, _), quantity in stock.items():
        least[product] = min(quantity, least.get(product, quantity))
    return least


@pytest.mark.parametrize("size", ["odd"])
def test_stock_ledger_and_resubmitted_lines(spark, size):
    base = sf_dir(size)
    lines, stock, sellers, titles = sales(base)
    bad = {(s, row[0]) for s, rows in lines.items() for row in rows if violates(row[4], sellers.get(row[3]), titles)}
    codes = replay({s: [row[1:3] for row in rows] for s, rows in lines.items()}, floor_of(stock), {s for s, _ in bad})
    reorder = dict(table("product", base, distinct="product_id, reorder_point"))
    want = set()
    for s in sorted(lines):
        if codes[s] is None:
            moved = Counter()
            for row in lines[s]:
                moved[row[1]] += row[2]
            for (product, location), quantity in list(stock.items()):
                if product in moved:
                    after = stock[product, location] = quantity - moved[product]
                    want.add((s, product, location, quantity, after, reorder.get(product) is not None and after < reorder[product]))
    got = inventory.stock_ledger(spark, base).drop("moved_at").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want

    again, least = {}, floor_of(stock)
    for s in sorted(s for s in lines if codes[s]):
        for row_no, product, qty, *_ in sorted(lines[s]):
            code = 51000 if (s, row_no) in bad else 53000 if product in least and qty > least[product] else None
            if code is None and product in least:
                least[product] -= qty
            again[s, row_no] = (codes[s], code)
    root = new_folder(spark, "test-resubmit")
    rows = shared_state.rejected_sales_resubmit_job(spark, base, root).collect()
    assert {(r.stmt_id, r.row_no): (r.first_error_code, r.error_code) for r in rows} == again and len(rows) == len(again)
    store = LogStore(spark, root)
    counts = [store.read(log).count() for log in ("discount_violation_log", "inventory_alert_log", "sales_order_detail")]
    assert len(shared_state.rejected_sales_resubmit_job(spark, base, root).collect()) == len(rows)
    assert [store.read(log).count() for log in ("discount_violation_log", "inventory_alert_log", "sales_order_detail")] == counts


def test_discount_limits(spark):
    base = sf_dir("odd")
    lines, stock, sellers, titles = sales(base)
    for r in inventory.discount_limit_backtest(spark, base).collect():
        bad = {s for s, rows in lines.items() for row in rows
               if row[4] > r.discount_limit and violates(Decimal(1), sellers.get(row[3]), titles)}
        codes = Counter(replay({s: [row[1:3] for row in rows] for s, rows in lines.items()}, floor_of(stock), bad).items())
        by_code = Counter(code for _, code in codes)
        assert (r.accepted_statements, r.rejected_for_discount, r.rejected_for_stock) == (by_code[None], by_code[51000], by_code[53000])
        sold = [row for (s, code) in codes if code is None for row in lines[s]]
        assert r.sold_qty == sum(row[2] for row in sold)
        assert abs(r.revenue - sum(row[2] * row[5] * (1 - row[4]) for row in sold)) <= Decimal("0.00005")


def test_price_audit_goes_on_after_a_column_is_added(spark):
    base, folder, root = sf_dir("odd"), new_folder(spark, "test-alter-audit"), new_folder(spark, "test-alter-store")
    for name in ("product", "product_change", "ddl_event"):
        read_table(spark, base, name).write.parquet(table_path(folder, name))
    for _ in range(2):  # the second run adds nothing
        product = shared_state.price_audit_across_alter_job(spark, folder, root)
        assert product.columns[-1] == "temp_col" and product.where("temp_col IS NOT NULL").count() == 0
        assert rows_of(product.select("product_id", "list_price", "reorder_point", "modified_date")) == rows_of(prices.product_price_upsert(spark, base))
        store = LogStore(spark, root)
        assert rows_of(store.read("product_price_audit")) == rows_of(prices.price_change_audit(spark, base))
        assert rows_of(store.read("price_review_queue")) == rows_of(prices.price_review_queue(spark, base))
    assert rows_of(prices.price_history(spark, folder)) == rows_of(prices.price_history(spark, base))
    assert schema_events.ddl_event_log(spark, folder).where("command_text LIKE '%temp_col%'").count() == 1
    read_table(spark, base, "product").drop("name").write.mode("append").parquet(table_path(folder, "product"))
    with pytest.raises(SchemaMismatch):
        shared_state.price_audit_across_alter_job(spark, folder, root)


def test_archived_logs(spark):
    base, root, keep_from = sf_dir("sf0.001"), new_folder(spark, "test-archive"), dt.datetime(2026, 7, 1)
    moved = {(r.log, r.month): tuple(r[2:]) for r in shared_state.audit_log_archive_job(spark, base, root).collect()}
    want = defaultdict(list)
    entries = shared_state.log_entries(spark, base).collect()
    for r in entries:
        if r.logged_at < keep_from:
            want[r.log, r.logged_at.date().replace(day=1)].append(r.entry_id)
    assert moved == {k: (len(ids), min(ids), max(ids)) for k, ids in want.items()}
    store = LogStore(spark, root)
    live, old = store.read("product_price_audit"), store.archived("product_price_audit").drop("month")
    assert live.where(F.col("modified_date") < F.lit(keep_from)).count() == 0
    assert rows_of(live.unionByName(old)) == rows_of(prices.price_change_audit(spark, base))
    assert {(r.log, r.month): tuple(r[2:]) for r in shared_state.audit_log_archive_job(spark, base, root).collect()} == moved
    # a late row stays in the live log until the next archive, and ids go on
    top = max(r.entry_id for r in entries if r.log == "price_change_audit")
    store.append("product_price_audit", old.limit(1).drop("audit_id"), 2)
    late = store.read("product_price_audit").where(F.col("modified_date") < F.lit(keep_from))
    assert [r.audit_id for r in late.collect()] == [top + 1]
    assert store.archive("product_price_audit", "modified_date", keep_from)
    assert late.sparkSession is spark and store.archived("product_price_audit").count() == old.count() + 1
    assert store.read("product_price_audit").count() == live.count()
