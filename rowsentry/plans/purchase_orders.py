"""Purchase order queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry import schemas
from rowsentry.functions.materialize import new_folder
from rowsentry.operators import purchase_orders as ops
from rowsentry.plans.common import Tables
from rowsentry.sources.tables import feed_intake, read_declared, table_path, write_intake

# Bad rows of the purchase order feed with the first message that applies.
BAD_ROWS_SQL = """
WITH po AS (SELECT DISTINCT * FROM purchase_order_change),
bad AS (
  SELECT *, CASE
      WHEN CAST(CAST(order_date AS DATE) AS TIMESTAMP) > stmt_ts THEN 'Invalid OrderDate (future date).'
      WHEN freight <= 0 THEN 'Freight must be greater than zero.'
      WHEN tax_amt <= 0 THEN 'TaxAmt must be greater than zero.' END AS error_message
  FROM po),
bad_rows AS (SELECT * FROM bad WHERE error_message IS NOT NULL),
rejected AS (SELECT DISTINCT stmt_id FROM bad_rows),
accepted AS (
  SELECT CAST(row_number() OVER (ORDER BY stmt_id, row_no) AS BIGINT) AS purchase_order_id, stmt_id, row_no,
         revision_number, status, employee_id, vendor_id, ship_method_id, order_date, ship_date, sub_total,
         tax_amt, freight, stmt_ts AS modified_date, stmt_ts
  FROM po WHERE stmt_id NOT IN (SELECT stmt_id FROM rejected))
"""

PURCHASE_ORDER_GATE_SQL = BAD_ROWS_SQL + """
SELECT s.stmt_id, r.stmt_id IS NULL AS accepted, CASE WHEN r.stmt_id IS NOT NULL THEN 52000 END AS error_code,
       CASE WHEN r.stmt_id IS NOT NULL THEN 'Purchase order validation failed. Insert cancelled and error logged.'
       END AS error_message
FROM (SELECT DISTINCT stmt_id FROM po) s LEFT JOIN rejected r ON r.stmt_id = s.stmt_id
"""

PURCHASE_ORDER_ERROR_LOG_SQL = BAD_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY stmt_id, row_no) AS BIGINT) AS error_id, stmt_id, row_no,
       purchase_order_id, error_message, stmt_ts AS logged_date
FROM bad_rows
"""

PURCHASE_ORDER_ACCEPT_SQL = BAD_ROWS_SQL + """
SELECT * EXCLUDE (stmt_ts) FROM accepted
"""

FUTURE_PURCHASE_ORDERS_SQL = BAD_ROWS_SQL + """
SELECT stmt_id, row_no, purchase_order_id, order_date, stmt_ts FROM accepted WHERE order_date > stmt_ts
"""

PURCHASE_ORDER_ERRORS_BY_VENDOR_SQL = BAD_ROWS_SQL + """
SELECT vendor_id, error_message, count(*) AS errors, count(DISTINCT stmt_id) AS statements
FROM bad_rows GROUP BY vendor_id, error_message
"""

ACCEPTED_PURCHASE_TOTALS_BY_VENDOR_MONTH_SQL = BAD_ROWS_SQL + """
SELECT vendor_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       CAST(sum(sub_total) AS DECIMAL(29,4)) AS sub_total, CAST(sum(freight) AS DECIMAL(29,4)) AS freight,
       CAST(sum(tax_amt) AS DECIMAL(29,4)) AS tax_amt
FROM accepted GROUP BY 1, 2
"""

PURCHASE_ORDER_FEED_INTAKE_SQL = """
SELECT DISTINCT * FROM purchase_order_change
"""


def _orders(t: Tables) -> DataFrame:
    return t.purchase_order_change


def purchase_order_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per purchase order statement."""
    return ops.order_gate(_orders(Tables(spark, base_dir)))


def purchase_order_error_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One error row per bad row, first applicable message."""
    return ops.error_log(_orders(Tables(spark, base_dir)))


def purchase_order_accept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of accepted statements as stored, with new ids."""
    orders = _orders(Tables(spark, base_dir))
    return ops.accepted_orders(orders, ops.order_gate(orders))


def future_purchase_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders timed later than their statement (they passed the date-only check)."""
    orders = _orders(Tables(spark, base_dir))
    stored = ops.accepted_orders(orders, ops.order_gate(orders))
    return (stored.where(F.col("order_date") > F.col("modified_date"))
            .select("stmt_id", "row_no", "purchase_order_id", "order_date",
                    F.col("modified_date").alias("stmt_ts")))


def purchase_order_errors_by_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation errors per vendor and message."""
    bad = ops.bad_rows(_orders(Tables(spark, base_dir)))
    return (bad.groupBy("vendor_id", "error_message")
            .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("stmt_id").alias("statements")))


def accepted_purchase_totals_by_vendor_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals per vendor over accepted orders (exact decimal sums)."""
    orders = _orders(Tables(spark, base_dir))
    stored = ops.accepted_orders(orders, ops.order_gate(orders))
    return (stored.groupBy("vendor_id", F.trunc(F.to_date("order_date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("sub_total").cast("decimal(29,4)").alias("sub_total"),
                 F.sum("freight").cast("decimal(29,4)").alias("freight"),
                 F.sum("tax_amt").cast("decimal(29,4)").alias("tax_amt")))


def purchase_order_feed_intake(spark: SparkSession, base_dir: str, intake_dir: str | None = None) -> DataFrame:
    """The feed read with its declared schema, one row per (stmt_id, row_no).

    Rows and the number of copies of each repeated row are written to ``intake_dir`` (default: a new folder).
    """
    name = "purchase_order_change"
    raw = read_declared(spark, table_path(base_dir, name), schemas.TABLES[name], name)
    return write_intake(feed_intake(raw, ["stmt_id", "row_no"], []), intake_dir or new_folder(spark, f"intake-{name}"))
