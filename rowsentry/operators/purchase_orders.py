"""Purchase order validation: a future date, freight <= 0 or tax <= 0 rejects the statement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsentry.functions.ids import number_rows
from rowsentry.functions.rules import (PO_FREIGHT_MESSAGE, PO_FUTURE_DATE_MESSAGE, PO_TAX_MESSAGE,
                                       PO_UNKNOWN_MESSAGE, PURCHASE_ORDER_ERROR)
from rowsentry.operators.gate import statement_verdicts

STORED_COLUMNS = ["revision_number", "status", "employee_id", "vendor_id", "ship_method_id", "order_date",
                  "ship_date", "sub_total", "tax_amt", "freight"]


def future_date(order_date: Column, as_of: Column) -> Column:
    """The order's date, taken at midnight, is after ``as_of``: later the same day passes."""
    return F.to_date(order_date).cast("timestamp_ntz") > as_of


def _flags(orders: DataFrame) -> DataFrame:
    # A NULL never makes a row bad, so each test is coalesced to false.
    return orders.select(
        "*",
        F.coalesce(future_date(F.col("order_date"), F.col("stmt_ts")), F.lit(False)).alias("_bad_date"),
        F.coalesce(F.col("freight") <= 0, F.lit(False)).alias("_bad_freight"),
        F.coalesce(F.col("tax_amt") <= 0, F.lit(False)).alias("_bad_tax"))


def bad_rows(orders: DataFrame) -> DataFrame:
    """Rows failing a check, with the first message that applies in ``error_message``."""
    flagged = _flags(orders)
    message = (F.when(F.col("_bad_date"), F.lit(PO_FUTURE_DATE_MESSAGE))
               .when(F.col("_bad_freight"), F.lit(PO_FREIGHT_MESSAGE))
               .when(F.col("_bad_tax"), F.lit(PO_TAX_MESSAGE))
               .otherwise(F.lit(PO_UNKNOWN_MESSAGE)))
    return (flagged.where(F.col("_bad_date") | F.col("_bad_freight") | F.col("_bad_tax"))
            .withColumn("error_message", message)
            .drop("_bad_date", "_bad_freight", "_bad_tax"))


def order_gate(orders: DataFrame, timed: bool = False) -> DataFrame:
    return statement_verdicts(orders, bad_rows(orders), PURCHASE_ORDER_ERROR, timed)


def error_log(orders: DataFrame, id_offset=0) -> DataFrame:
    rows = bad_rows(orders).select("stmt_id", "row_no", "purchase_order_id", "error_message",
                                   F.col("stmt_ts").alias("logged_date"))
    return number_rows(rows, ["stmt_id", "row_no"], "error_id", id_offset).select(
        "error_id", "stmt_id", "row_no", "purchase_order_id", "error_message", "logged_date")


def accepted_orders(orders: DataFrame, verdicts: DataFrame, id_offset=0) -> DataFrame:
    """Rows of accepted statements with new ids; the caller's id is dropped and the
    order date keeps its time of day."""
    rejected = verdicts.where(~F.col("accepted")).select("stmt_id")
    rows = (orders.join(rejected, "stmt_id", "left_anti")
            .select("stmt_id", "row_no", *STORED_COLUMNS, F.col("stmt_ts").alias("modified_date")))
    return number_rows(rows, ["stmt_id", "row_no"], "purchase_order_id", id_offset).select(
        "purchase_order_id", "stmt_id", "row_no", *STORED_COLUMNS, "modified_date")
