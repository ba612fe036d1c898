"""Business-rule constants and column expressions shared by the rule sets.

Error codes and message texts are part of the output and must stay exactly as written.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error codes and messages of the four gated rule sets (code, message).
DISCOUNT_ERROR = (51000, "Discount exceeds 30% and salesperson is not authorized. Transaction rolled back.")
PURCHASE_ORDER_ERROR = (52000, "Purchase order validation failed. Insert cancelled and error logged.")
STOCK_ERROR = (53000, "Inventory transaction failed: insufficient stock.")
EMPLOYEE_DELETE_ERROR = (54000, "Employee has active department assignment. Deletion cancelled.")

# Log message texts.
DISCOUNT_VIOLATION_MESSAGE = "Unauthorized discount greater than 30% detected."
STOCK_SHORTAGE_MESSAGE = "Order quantity exceeds available inventory."
LOW_STOCK_MESSAGE = "Stock below reorder point."
TERMINATION_PREVENTED_REASON = "Deletion prevented: active department assignment."
TERMINATION_DONE_REASON = "Employee record deleted."
# Purchase order messages, in the order they are tested; the first that applies is logged.
PO_FUTURE_DATE_MESSAGE = "Invalid OrderDate (future date)."
PO_FREIGHT_MESSAGE = "Freight must be greater than zero."
PO_TAX_MESSAGE = "TaxAmt must be greater than zero."
PO_UNKNOWN_MESSAGE = "Unknown validation error."
REVIEW_PENDING = "Pending"

# Thresholds.
DISCOUNT_LIMIT = Decimal("0.30")         # a discount above this needs an exempt title
EXEMPT_TITLE = "sales manager"          # compared lower-cased, trailing spaces removed
PRICE_DROP_RATIO = Decimal("0.8")        # a new price below old * 0.8 is queued for review

# Schema-change event types the monitor logs.
MONITORED_EVENT_TYPES = ("ALTER_TABLE", "DROP_TABLE", "ALTER_PROCEDURE")


def exceeds(col: Column, limit: Decimal) -> Column:
    """Exact decimal comparison ``col > limit`` (a Python float would compare as double)."""
    return col > F.lit(limit)


def title_is_exempt(title: Column, exempt: str = EXEMPT_TITLE) -> Column:
    """Title equal to ``exempt`` ignoring case and trailing U+0020 spaces (not other blanks)."""
    return F.lower(F.rtrim(title)) == F.lit(exempt.lower())


def verdict_columns(error_code: Column, error_message: Column) -> list[Column]:
    """accepted / error_code / error_message from a nullable rejection code."""
    return [error_code.isNull().alias("accepted"),
            error_code.cast("int").alias("error_code"),
            error_message.cast("string").alias("error_message")]


def reject_with(flag: Column, error: tuple[int, str]) -> tuple[Column, Column]:
    """(code, message) columns that are set only where ``flag`` is true."""
    return (F.when(flag, F.lit(error[0])), F.when(flag, F.lit(error[1])))
