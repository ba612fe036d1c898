"""Declared schemas of the base tables, change feeds and the logs the engine writes.

Feeds are read with these schemas and never inferred; a file whose columns or
types differ is refused (see ``rowsentry.sources.tables``).
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()


_SIMPLE = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": TS,
    "double": T.DoubleType(), "array<string>": T.ArrayType(T.StringType()),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def _schema(spec: str) -> T.StructType:
    """Build a StructType from ``"name type, name type"`` (types as in Spark DDL)."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", spec):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_name.strip()), True))
    return T.StructType(fields)


# ---- base tables -----------------------------------------------------------
PRODUCT = _schema(
    "product_id bigint, product_number string, name string, list_price decimal(19,4), "
    "standard_cost decimal(19,4), reorder_point int, safety_stock_level int, "
    "sell_start_date timestamp_ntz, modified_date timestamp_ntz")
PRODUCT_INVENTORY = _schema(
    "product_id bigint, location_id bigint, shelf string, bin int, quantity int, "
    "modified_date timestamp_ntz")
EMPLOYEE = _schema(
    "business_entity_id bigint, national_id_number string, login_id string, job_title string, "
    "birth_date date, marital_status string, gender string, hire_date date, "
    "salaried_flag boolean, modified_date timestamp_ntz")
EMPLOYEE_DEPARTMENT_HISTORY = _schema(
    "business_entity_id bigint, department_id int, shift_id int, start_date date, end_date date")
SALES_ORDER_HEADER = _schema(
    "sales_order_id bigint, order_date timestamp_ntz, due_date timestamp_ntz, "
    "ship_date timestamp_ntz, status int, online_order_flag boolean, customer_id bigint, "
    "sales_person_id bigint, territory_id int, sub_total decimal(19,4), tax_amt decimal(19,4), "
    "freight decimal(19,4), modified_date timestamp_ntz")
SALES_ORDER_DETAIL = _schema(
    "sales_order_detail_id bigint, sales_order_id bigint, order_qty int, product_id bigint, "
    "special_offer_id int, unit_price decimal(19,4), unit_price_discount decimal(19,4), "
    "rowguid string, modified_date timestamp_ntz")
PRICE_REVIEW_DECISION = _schema(
    "queue_ref bigint, product_id bigint, old_price decimal(19,4), new_price decimal(19,4), "
    "changed_by string, change_date timestamp_ntz, decided_at timestamp_ntz, reviewer string, "
    "decision string")

# ---- change feeds ------------------------------------------------------------
SALES_LINE_CHANGE = _schema(
    "stmt_id bigint, row_no int, op string, sales_order_detail_id bigint, sales_order_id bigint, "
    "order_qty int, product_id bigint, special_offer_id int, unit_price decimal(19,4), "
    "unit_price_discount decimal(19,4), rowguid string, modified_date timestamp_ntz, "
    "actor string, stmt_ts timestamp_ntz, received_at timestamp_ntz")
PRODUCT_CHANGE = _schema(
    "stmt_id bigint, row_no int, product_id bigint, assigned_columns array<string>, "
    "old_list_price decimal(19,4), new_list_price decimal(19,4), old_reorder_point int, "
    "new_reorder_point int, actor string, stmt_ts timestamp_ntz, received_at timestamp_ntz")
PURCHASE_ORDER_CHANGE = _schema(
    "stmt_id bigint, row_no int, purchase_order_id bigint, revision_number int, status int, "
    "employee_id bigint, vendor_id bigint, ship_method_id int, order_date timestamp_ntz, "
    "ship_date timestamp_ntz, sub_total decimal(19,4), tax_amt decimal(19,4), "
    "freight decimal(19,4), modified_date timestamp_ntz, actor string, stmt_ts timestamp_ntz, "
    "received_at timestamp_ntz")
EMPLOYEE_DELETE_REQUEST = _schema(
    "stmt_id bigint, row_no int, business_entity_id bigint, actor string, "
    "stmt_ts timestamp_ntz, received_at timestamp_ntz")
DDL_EVENT = _schema(
    "event_id bigint, event_xml string, actor string, stmt_ts timestamp_ntz, "
    "received_at timestamp_ntz")

TABLES: dict[str, T.StructType] = {
    "product": PRODUCT,
    "product_inventory": PRODUCT_INVENTORY,
    "employee": EMPLOYEE,
    "employee_department_history": EMPLOYEE_DEPARTMENT_HISTORY,
    "sales_order_header": SALES_ORDER_HEADER,
    "sales_order_detail": SALES_ORDER_DETAIL,
    "price_review_decision": PRICE_REVIEW_DECISION,
    "sales_line_change": SALES_LINE_CHANGE,
    "product_change": PRODUCT_CHANGE,
    "purchase_order_change": PURCHASE_ORDER_CHANGE,
    "employee_delete_request": EMPLOYEE_DELETE_REQUEST,
    "ddl_event": DDL_EVENT,
}

# Feed name -> (row key, statement-level columns that all rows of a statement share).
FEEDS: dict[str, tuple[list[str], list[str]]] = {
    "sales_line_change": (["stmt_id", "row_no"], ["op", "actor", "stmt_ts", "received_at"]),
    "product_change": (["stmt_id", "row_no"], ["actor", "stmt_ts", "received_at"]),
    "purchase_order_change": (["stmt_id", "row_no"], ["actor", "stmt_ts", "received_at"]),
    "employee_delete_request": (["stmt_id", "row_no"], ["actor", "stmt_ts", "received_at"]),
    "ddl_event": (["event_id"], ["actor", "stmt_ts", "received_at"]),
}

# ---- verdicts ------------------------------------------------------------------
VERDICT = _schema("stmt_id bigint, accepted boolean, error_code int, error_message string")

# ---- logs the engine writes ------------------------------------------------------
# Each log: declared schema, id column, NOT NULL columns, max string lengths, defaults.
LOGS: dict[str, dict] = {
    "product_price_audit": {
        "schema": _schema("audit_id bigint, stmt_id bigint, product_id bigint, old_price decimal(19,4), "
                          "new_price decimal(19,4), modified_by string, modified_date timestamp_ntz"),
        "id": "audit_id", "not_null": ["product_id"], "lengths": {"modified_by": 100},
        "defaults": {}, "order": ["stmt_id", "product_id"]},
    "price_review_queue": {
        "schema": _schema("queue_id bigint, stmt_id bigint, product_id bigint, old_price decimal(19,4), "
                          "new_price decimal(19,4), changed_by string, change_date timestamp_ntz, "
                          "review_status string"),
        "id": "queue_id", "not_null": [], "lengths": {"changed_by": 100, "review_status": 50},
        "defaults": {"review_status": "Pending"}, "order": ["stmt_id", "product_id"]},
    "discount_violation_log": {
        "schema": _schema("log_id bigint, stmt_id bigint, row_no int, sales_order_id bigint, "
                          "sales_person_id bigint, violation_message string, "
                          "attempted_discount decimal(5,2), created_date timestamp_ntz"),
        "id": "log_id", "not_null": [], "lengths": {"violation_message": 255},
        "defaults": {}, "order": ["stmt_id", "row_no"]},
    "inventory_alert_log": {
        "schema": _schema("alert_id bigint, stmt_id bigint, row_no int, product_id bigint, "
                          "location_id bigint, current_quantity int, reorder_point int, "
                          "alert_message string, logged_date timestamp_ntz"),
        "id": "alert_id", "not_null": ["product_id"], "lengths": {"alert_message": 255},
        "defaults": {}, "order": ["stmt_id", "row_no", "product_id", "location_id"]},
    "termination_audit": {
        "schema": _schema("audit_id bigint, stmt_id bigint, employee_id bigint, "
                          "termination_date timestamp_ntz, terminated_by string, reason string"),
        "id": "audit_id", "not_null": ["employee_id"],
        "lengths": {"terminated_by": 100, "reason": 255}, "defaults": {},
        "order": ["stmt_id", "employee_id"]},
    "employee_archive": {
        "schema": _schema("stmt_id bigint, employee_id bigint, national_id_number string, "
                          "login_id string, job_title string, birth_date date, marital_status string, "
                          "gender string, hire_date date, modified_date timestamp_ntz"),
        "id": None, "not_null": [], "lengths": {}, "defaults": {},
        "order": ["stmt_id", "employee_id"]},
    "database_event_log": {
        "schema": _schema("event_log_id bigint, event_id bigint, event_type string, object_name string, "
                          "command_text string, performed_by string, logged_date timestamp_ntz"),
        "id": "event_log_id", "not_null": [],
        "lengths": {"event_type": 100, "object_name": 255, "performed_by": 100},
        "defaults": {}, "order": ["event_id"]},
    "order_error_log": {
        "schema": _schema("error_id bigint, stmt_id bigint, row_no int, purchase_order_id bigint, "
                          "error_message string, logged_date timestamp_ntz"),
        "id": "error_id", "not_null": [], "lengths": {"error_message": 255}, "defaults": {},
        "order": ["stmt_id", "row_no"]},
    "ddl_event_quarantine": {
        "schema": _schema("event_id bigint, event_xml string, actor string, stmt_ts timestamp_ntz"),
        "id": None, "not_null": [], "lengths": {}, "defaults": {}, "order": ["event_id"]},
    "purchase_order_header": {
        "schema": _schema("purchase_order_id bigint, stmt_id bigint, row_no int, revision_number int, "
                          "status int, employee_id bigint, vendor_id bigint, ship_method_id int, "
                          "order_date timestamp_ntz, ship_date timestamp_ntz, sub_total decimal(19,4), "
                          "tax_amt decimal(19,4), freight decimal(19,4), modified_date timestamp_ntz"),
        "id": "purchase_order_id", "not_null": [], "lengths": {}, "defaults": {},
        "order": ["stmt_id", "row_no"]},
    "sales_order_detail": {
        "schema": _schema("sales_order_detail_id bigint, stmt_id bigint, row_no int, sales_order_id bigint, "
                          "order_qty int, product_id bigint, special_offer_id int, unit_price decimal(19,4), "
                          "unit_price_discount decimal(19,4), rowguid string, modified_date timestamp_ntz"),
        "id": "sales_order_detail_id", "not_null": [], "lengths": {}, "defaults": {},
        "order": ["stmt_id", "row_no"]},
    "feed_copies": {
        "schema": _schema("feed string, stmt_id bigint, row_no int, copies bigint"),
        "id": None, "not_null": ["feed"], "lengths": {}, "defaults": {}, "order": ["stmt_id", "row_no"]},
    "update_verdicts": {
        "schema": _schema("stmt_id bigint, accepted boolean, error_code int, error_message string, "
                          "stmt_ts timestamp_ntz"),
        "id": None, "not_null": ["stmt_id"], "lengths": {}, "defaults": {}, "order": ["stmt_id"]},
    "sales_line_update_log": {
        "schema": _schema("stmt_id bigint, row_no int, sales_order_detail_id bigint, order_qty int, "
                          "unit_price decimal(19,4), unit_price_discount decimal(19,4), special_offer_id int, "
                          "modified_date timestamp_ntz"),
        "id": None, "not_null": ["sales_order_detail_id"], "lengths": {}, "defaults": {},
        "order": ["stmt_id", "row_no"]},
    "statement_verdicts": {
        "schema": _schema("stmt_id bigint, accepted boolean, error_code int, error_message string, "
                          "stmt_ts timestamp_ntz"),
        "id": None, "not_null": ["stmt_id"], "lengths": {}, "defaults": {}, "order": ["stmt_id"]},
}
# What each micro-batch adds to a count, and the rows that came too late for the stream's own memory of copies.
LOGS |= {name: {"schema": _schema(columns), "id": None, "not_null": [], "lengths": {}, "defaults": {}, "order": []} for name, columns in {
    "daily_violations": "day date, sales_person_id bigint, violations bigint",
    "hourly_demand": "window_start timestamp_ntz, product_id bigint, lines bigint, qty bigint",
    "late_sales_lines": "stmt_id bigint, row_no int",
}.items()}
# A store that takes in several feeds keeps the verdicts of each apart: their statement ids are their own.
LOGS["purchase_order_verdicts"] = LOGS["employee_delete_verdicts"] = LOGS["statement_verdicts"]
