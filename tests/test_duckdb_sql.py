"""Each query with a DuckDB statement of its result gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from table_helpers import assert_same_as_sql, sf_dir
from rowsentry.plans import discount, employees, feeds, inventory, jobs, prices, purchase_orders

CASES = [
    (discount.discount_violation_log, discount.DISCOUNT_VIOLATION_LOG_SQL),
    (discount.discount_insert_gate, discount.DISCOUNT_INSERT_GATE_SQL),
    (discount.discount_update_gate, discount.DISCOUNT_UPDATE_GATE_SQL),
    (discount.high_discount_lines, discount.HIGH_DISCOUNT_LINES_SQL),
    (discount.orders_with_salesperson, discount.ORDERS_WITH_SALESPERSON_SQL),
    (discount.employee_lookup, discount.EMPLOYEE_LOOKUP_SQL),
    (discount.discount_violations_by_salesperson, discount.DISCOUNT_VIOLATIONS_BY_SALESPERSON_SQL),
    (discount.top_discounting_salespeople, discount.TOP_DISCOUNTING_SALESPEOPLE_SQL),
    (discount.salesperson_discount_rolling, discount.SALESPERSON_DISCOUNT_ROLLING_SQL),
    (employees.employee_delete_gate, employees.EMPLOYEE_DELETE_GATE_SQL),
    (employees.termination_prevented_audit, employees.TERMINATION_PREVENTED_AUDIT_SQL),
    (employees.employee_archive, employees.EMPLOYEE_ARCHIVE_SQL),
    (employees.termination_audit, employees.TERMINATION_AUDIT_SQL),
    (employees.employee_delete_apply, employees.EMPLOYEE_DELETE_APPLY_SQL),
    (employees.active_assignments, employees.ACTIVE_ASSIGNMENTS_SQL),
    (employees.latest_terminations, employees.LATEST_TERMINATIONS_SQL),
    (employees.terminations_by_department, employees.TERMINATIONS_BY_DEPARTMENT_SQL),
    (purchase_orders.purchase_order_gate, purchase_orders.PURCHASE_ORDER_GATE_SQL),
    (purchase_orders.purchase_order_error_log, purchase_orders.PURCHASE_ORDER_ERROR_LOG_SQL),
    (purchase_orders.purchase_order_accept, purchase_orders.PURCHASE_ORDER_ACCEPT_SQL),
    (purchase_orders.future_purchase_orders, purchase_orders.FUTURE_PURCHASE_ORDERS_SQL),
    (purchase_orders.purchase_order_errors_by_vendor, purchase_orders.PURCHASE_ORDER_ERRORS_BY_VENDOR_SQL),
    (purchase_orders.accepted_purchase_totals_by_vendor_month,
     purchase_orders.ACCEPTED_PURCHASE_TOTALS_BY_VENDOR_MONTH_SQL),
    (purchase_orders.purchase_order_feed_intake, purchase_orders.PURCHASE_ORDER_FEED_INTAKE_SQL),
    (prices.price_update_apply, prices.PRICE_UPDATE_APPLY_SQL),
    (prices.price_change_audit, prices.PRICE_CHANGE_AUDIT_SQL),
    (prices.price_review_queue, prices.PRICE_REVIEW_QUEUE_SQL),
    (prices.product_price_upsert, prices.PRODUCT_PRICE_UPSERT_SQL),
    (prices.price_history, prices.PRICE_HISTORY_SQL),
    (prices.price_log_gaps, prices.PRICE_LOG_GAPS_SQL),
    (prices.price_as_of_sale, prices.PRICE_AS_OF_SALE_SQL),
    (prices.review_queue_backlog, prices.REVIEW_QUEUE_BACKLOG_SQL),
    (feeds.late_statements, feeds.LATE_STATEMENTS_SQL),
    (feeds.duplicate_change_rows, feeds.DUPLICATE_CHANGE_ROWS_SQL),
    (feeds.sales_line_feed_intake, feeds.SALES_LINE_FEED_INTAKE_SQL),
    (jobs.audit_log_append, prices.PRICE_CHANGE_AUDIT_SQL),
    (jobs.price_audit_job, prices.PRICE_CHANGE_AUDIT_SQL),
    (jobs.purchase_order_insert_job, purchase_orders.PURCHASE_ORDER_GATE_SQL),
    (jobs.employee_delete_job, employees.EMPLOYEE_DELETE_GATE_SQL),
    (jobs.sales_line_update_job, discount.DISCOUNT_UPDATE_GATE_SQL),
    (inventory.stock_check, inventory.STOCK_CHECK_SQL),
    (inventory.stock_shortage_log, inventory.STOCK_SHORTAGE_LOG_SQL),
    (inventory.inventory_deduct, inventory.INVENTORY_DEDUCT_SQL),
    (inventory.restock_plan, inventory.RESTOCK_PLAN_SQL),
    (feeds.sales_line_update_replay, feeds.SALES_LINE_UPDATE_REPLAY_SQL),
    (inventory.approx_top_products_by_demand, inventory.TOP_PRODUCTS_BY_DEMAND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_duckdb_sql(spark, query, sql, sf):
    base = sf_dir(sf)
    assert_same_as_sql(query(spark, base), sql, base)
