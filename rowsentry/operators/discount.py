"""Discount authorisation: a discount above the limit needs a seller with the exempt title."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsentry.functions.ids import number_rows
from rowsentry.functions.rules import (DISCOUNT_ERROR, DISCOUNT_LIMIT, DISCOUNT_VIOLATION_MESSAGE,
                                       EXEMPT_TITLE, exceeds, title_is_exempt)
from rowsentry.operators.gate import statement_verdicts


def order_sellers(header: DataFrame) -> DataFrame:
    """sales_order_id -> sales_person_id for orders that have a seller."""
    return header.where(F.col("sales_person_id").isNotNull()).select("sales_order_id", "sales_person_id")


def unauthorised_sellers(employee: DataFrame, exempt_title: str = EXEMPT_TITLE) -> DataFrame:
    """Employees with a title that is not the exempt one (NULL titles are never checked)."""
    until = [c for c in employee.columns if c == "present_until"]
    return (employee.where(F.col("job_title").isNotNull() & ~title_is_exempt(F.col("job_title"), exempt_title))
            .select(F.col("business_entity_id").alias("sales_person_id"), *until))


def find_violations(lines: DataFrame, header: DataFrame, employee: DataFrame,
                    limit: Decimal = DISCOUNT_LIMIT, exempt_title: str = EXEMPT_TITLE) -> DataFrame:
    """Feed rows whose discount exceeds ``limit`` and whose seller may not grant it.

    The discount filter runs first (it reaches the parquet scan), so only the few
    high-discount rows are shuffled into the joins. Unknown orders, orders without
    a seller, unknown sellers and NULL titles drop out of the inner joins and pass.
    Adds ``sales_person_id``. If ``employee`` has a column ``present_until``, a seller
    is unknown to statements from that time on.
    """
    high = lines.where(exceeds(F.col("unit_price_discount"), limit))
    found = (high.join(order_sellers(header), "sales_order_id")
             .join(unauthorised_sellers(employee, exempt_title), "sales_person_id"))
    if "present_until" not in found.columns:
        return found
    return found.where(F.col("present_until").isNull() | (F.col("stmt_ts") < F.col("present_until"))).drop("present_until")


def violation_log(violations: DataFrame) -> DataFrame:
    """Rows of the discount violation log, numbered by statement and row."""
    rows = violations.select(
        "stmt_id", "row_no", "sales_order_id", "sales_person_id",
        F.lit(DISCOUNT_VIOLATION_MESSAGE).alias("violation_message"),
        # decimal(19,4) -> decimal(5,2) rounds half up: 0.3040 -> 0.30, 0.3050 -> 0.31
        F.col("unit_price_discount").cast("decimal(5,2)").alias("attempted_discount"),
        F.col("stmt_ts").alias("created_date"))
    return number_rows(rows, ["stmt_id", "row_no"], "log_id").select(
        "log_id", "stmt_id", "row_no", "sales_order_id", "sales_person_id",
        "violation_message", "attempted_discount", "created_date")


def discount_gate(lines: DataFrame, header: DataFrame, employee: DataFrame,
                  limit: Decimal = DISCOUNT_LIMIT, exempt_title: str = EXEMPT_TITLE,
                  high: DataFrame | None = None, violations: DataFrame | None = None, timed: bool = False) -> DataFrame:
    """One verdict per statement of ``lines``: one violating row rejects the whole statement.

    ``high`` may carry the rows of ``lines`` above the limit, already filtered (and
    freed of copies) closer to the scan; by default they are taken from ``lines``.
    ``violations`` are those of ``lines``, if they have been found already. ``timed`` adds each statement's ``stmt_ts``.
    """
    if violations is None:
        violations = find_violations(lines if high is None else high, header, employee, limit, exempt_title)
    return statement_verdicts(lines, violations, DISCOUNT_ERROR, timed)
