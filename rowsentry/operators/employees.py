"""Employee deletion: an open department assignment blocks the whole statement.

Statements apply in ``stmt_id`` order, but the outcome needs no sequential pass.
An employee with an open assignment can never be removed (every statement naming
it is rejected, and the history is not changed), so it is part of every statement
that names it; a statement is therefore rejected exactly when it names a known
employee with an open assignment, whatever ran before. Among accepted statements,
an employee is removed by the first one (smallest ``stmt_id``) that names it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsentry.functions.ids import number_rows
from rowsentry.functions.materialize import Scratch
from rowsentry.functions.rules import (EMPLOYEE_DELETE_ERROR, TERMINATION_DONE_REASON,
                                       TERMINATION_PREVENTED_REASON)
from rowsentry.operators.gate import statement_verdicts

ARCHIVE_COLUMNS = ["national_id_number", "login_id", "job_title", "birth_date", "marital_status",
                   "gender", "hire_date"]


@dataclass
class DeletionOutcome:
    verdicts: DataFrame   # stmt_id, accepted, error_code, error_message
    removed: DataFrame    # business_entity_id, stmt_id, actor, stmt_ts of the removing statement
    prevented: DataFrame  # stmt_id, business_entity_id, actor, stmt_ts for blocked statements


def open_assignments(history: DataFrame) -> DataFrame:
    return history.where(F.col("end_date").isNull()).select("business_entity_id").distinct()


def resolve_deletions(requests: DataFrame, employee: DataFrame, history: DataFrame,
                      scratch: Scratch | None = None) -> DeletionOutcome:
    """Judge deletion statements. ``requests`` holds one row per (stmt_id, row_no).

    For a caller that uses the whole outcome, ``scratch`` stores the steps that its parts share, and the
    verdicts carry their statement's ``stmt_ts``.
    """
    def shared(step: DataFrame, name: str) -> DataFrame:
        return step if scratch is None else scratch.write(step, name)

    # actor and stmt_ts are the same on every row of a statement, so a distinct over
    # these columns keeps one row per (statement, employee) with a hash aggregation.
    named = requests.select("stmt_id", "business_entity_id", "actor", "stmt_ts").distinct()
    known = shared(named.join(employee.select("business_entity_id"), "business_entity_id", "left_semi"), "known")
    blocking = known.join(open_assignments(history), "business_entity_id", "left_semi")
    rejected = shared(blocking.select("stmt_id").distinct(), "rejected")
    verdicts = statement_verdicts(requests, rejected, EMPLOYEE_DELETE_ERROR, timed=scratch is not None)
    accepted_rows = known.join(rejected, "stmt_id", "left_anti")
    first = accepted_rows.groupBy("business_entity_id").agg(F.min("stmt_id").alias("stmt_id"))
    removed = shared(accepted_rows.join(first, ["business_entity_id", "stmt_id"], "left_semi").select(
        "business_entity_id", "stmt_id", "actor", "stmt_ts"), "removed")
    # In a blocked statement, an employee already removed by an earlier accepted
    # statement is no longer there to be logged.
    prevented = (known.join(rejected, "stmt_id", "left_semi")
                 .join(removed.select("business_entity_id", F.col("stmt_id").alias("_removed_by")),
                       "business_entity_id", "left")
                 .where(F.col("_removed_by").isNull() | (F.col("_removed_by") > F.col("stmt_id")))
                 .drop("_removed_by"))
    return DeletionOutcome(verdicts, removed, prevented)


def prevented_audit(outcome: DeletionOutcome) -> DataFrame:
    return outcome.prevented.select(
        "stmt_id", F.col("business_entity_id").alias("employee_id"),
        F.col("stmt_ts").alias("termination_date"), F.col("actor").alias("terminated_by"),
        F.lit(TERMINATION_PREVENTED_REASON).alias("reason"))


def archive_rows(outcome: DeletionOutcome, employee: DataFrame) -> DataFrame:
    """Copies of removed employees; ``modified_date`` is the archiving statement's time."""
    return (outcome.removed.join(employee.select("business_entity_id", *ARCHIVE_COLUMNS), "business_entity_id")
            .select("stmt_id", F.col("business_entity_id").alias("employee_id"), *ARCHIVE_COLUMNS,
                    F.col("stmt_ts").alias("modified_date")))


def with_leaving_time(employee: DataFrame, archive: DataFrame) -> DataFrame:
    """``employee`` with ``present_until``, the time of the statement that removed each of them (NULL: present)."""
    left = archive.select(F.col("employee_id").alias("business_entity_id"), F.col("modified_date").alias("present_until"))
    return employee.join(left, "business_entity_id", "left")


def completed_audit(outcome: DeletionOutcome) -> DataFrame:
    return outcome.removed.select(
        "stmt_id", F.col("business_entity_id").alias("employee_id"),
        F.col("stmt_ts").alias("termination_date"), F.col("actor").alias("terminated_by"),
        F.lit(TERMINATION_DONE_REASON).alias("reason"))


def termination_log(outcome: DeletionOutcome) -> DataFrame:
    rows = prevented_audit(outcome).unionByName(completed_audit(outcome))
    return number_rows(rows, ["stmt_id", "employee_id"], "audit_id").select(
        "audit_id", "stmt_id", "employee_id", "termination_date", "terminated_by", "reason")


def remaining_employees(outcome: DeletionOutcome, employee: DataFrame) -> DataFrame:
    return employee.join(outcome.removed.select("business_entity_id"), "business_entity_id", "left_anti")
