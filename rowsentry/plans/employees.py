"""Employee deletion queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.functions.materialize import write_snapshot
from rowsentry.operators import employees as ops
from rowsentry.operators.reports import latest
from rowsentry.plans.common import Tables

# Requests resolved to known employees, statements blocked by an open assignment,
# and each remaining employee's removing statement (the first accepted one).
DELETION_SQL = """
WITH req AS (SELECT DISTINCT * FROM employee_delete_request),
named AS (SELECT DISTINCT stmt_id, business_entity_id, actor, stmt_ts FROM req
          WHERE business_entity_id IN (SELECT business_entity_id FROM employee)),
active AS (SELECT DISTINCT business_entity_id FROM employee_department_history WHERE end_date IS NULL),
rejected AS (SELECT DISTINCT stmt_id FROM named WHERE business_entity_id IN (SELECT business_entity_id FROM active)),
removed AS (SELECT business_entity_id, min(stmt_id) AS stmt_id FROM named
            WHERE stmt_id NOT IN (SELECT stmt_id FROM rejected) GROUP BY business_entity_id),
removed_full AS (SELECT r.business_entity_id, r.stmt_id, n.actor, n.stmt_ts FROM removed r
                 JOIN named n ON n.stmt_id = r.stmt_id AND n.business_entity_id = r.business_entity_id),
prevented AS (SELECT n.stmt_id, n.business_entity_id, n.actor, n.stmt_ts FROM named n
              LEFT JOIN removed r ON r.business_entity_id = n.business_entity_id
              WHERE n.stmt_id IN (SELECT stmt_id FROM rejected) AND (r.stmt_id IS NULL OR r.stmt_id > n.stmt_id)),
audit AS (
  SELECT stmt_id, business_entity_id AS employee_id, stmt_ts AS termination_date, actor AS terminated_by,
         'Deletion prevented: active department assignment.' AS reason FROM prevented
  UNION ALL
  SELECT stmt_id, business_entity_id, stmt_ts, actor, 'Employee record deleted.' FROM removed_full)
"""

EMPLOYEE_DELETE_GATE_SQL = DELETION_SQL + """
SELECT s.stmt_id, r.stmt_id IS NULL AS accepted,
       CASE WHEN r.stmt_id IS NOT NULL THEN 54000 END AS error_code,
       CASE WHEN r.stmt_id IS NOT NULL THEN 'Employee has active department assignment. Deletion cancelled.' END
         AS error_message
FROM (SELECT DISTINCT stmt_id FROM req) s LEFT JOIN rejected r ON r.stmt_id = s.stmt_id
"""

TERMINATION_PREVENTED_AUDIT_SQL = DELETION_SQL + """
SELECT stmt_id, business_entity_id AS employee_id, stmt_ts AS termination_date, actor AS terminated_by,
       'Deletion prevented: active department assignment.' AS reason FROM prevented
"""

EMPLOYEE_ARCHIVE_SQL = DELETION_SQL + """
SELECT r.stmt_id, e.business_entity_id AS employee_id, e.national_id_number, e.login_id, e.job_title,
       e.birth_date, e.marital_status, e.gender, e.hire_date, r.stmt_ts AS modified_date
FROM removed_full r JOIN employee e ON e.business_entity_id = r.business_entity_id
"""

TERMINATION_AUDIT_SQL = DELETION_SQL + """
SELECT CAST(row_number() OVER (ORDER BY stmt_id, employee_id) AS BIGINT) AS audit_id, * FROM audit
"""

EMPLOYEE_DELETE_APPLY_SQL = DELETION_SQL + """
SELECT * FROM employee WHERE business_entity_id NOT IN (SELECT business_entity_id FROM removed)
"""

ACTIVE_ASSIGNMENTS_SQL = """
SELECT h.business_entity_id, e.job_title, h.department_id, h.start_date, h.end_date
FROM employee_department_history h JOIN employee e ON e.business_entity_id = h.business_entity_id
WHERE h.end_date IS NULL
"""

LATEST_TERMINATIONS_SQL = DELETION_SQL + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY stmt_id, employee_id) AS BIGINT) AS audit_id, * FROM audit)
ORDER BY termination_date DESC, audit_id DESC LIMIT 5
"""

TERMINATIONS_BY_DEPARTMENT_SQL = DELETION_SQL + """
, latest AS (SELECT business_entity_id, arg_max({'d': department_id}, start_date).d AS department_id
             FROM employee_department_history GROUP BY business_entity_id)
SELECT l.department_id, count(*) AS terminations
FROM removed r LEFT JOIN latest l ON l.business_entity_id = r.business_entity_id
GROUP BY l.department_id
"""


def _outcome(t: Tables) -> ops.DeletionOutcome:
    requests = t.feed("employee_delete_request",
                      columns=["stmt_id", "row_no", "business_entity_id", "actor", "stmt_ts"])
    return ops.resolve_deletions(requests, t.employee, t.employee_department_history)


def employee_delete_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per deletion statement."""
    return _outcome(Tables(spark, base_dir)).verdicts


def termination_prevented_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows for every still-present employee named by a blocked statement."""
    return ops.prevented_audit(_outcome(Tables(spark, base_dir)))


def employee_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive copies of the employees actually removed."""
    t = Tables(spark, base_dir)
    return ops.archive_rows(_outcome(t), t.employee)


def termination_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocked and completed deletions together, numbered by statement and employee."""
    return ops.termination_log(_outcome(Tables(spark, base_dir)))


def employee_delete_apply(spark: SparkSession, base_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The employee table after every accepted deletion statement.

    It is written to ``snapshot_dir``, or to a new folder below the shared one.
    """
    t = Tables(spark, base_dir)
    return write_snapshot(ops.remaining_employees(_outcome(t), t.employee), "employee", snapshot_dir)


def active_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open department assignments of known employees, one row per assignment."""
    t = Tables(spark, base_dir)
    return (t.employee_department_history.where(F.col("end_date").isNull())
            .join(t.employee.select("business_entity_id", "job_title"), "business_entity_id")
            .select("business_entity_id", "job_title", "department_id", "start_date", "end_date"))


def latest_terminations(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The n newest termination audit rows (ties: larger audit_id first)."""
    return latest(termination_audit(spark, base_dir), "termination_date", "audit_id", n)


def terminations_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed terminations per department of the employee's latest assignment."""
    t = Tables(spark, base_dir)
    latest = (t.employee_department_history.groupBy("business_entity_id")
              .agg(F.max_by("department_id", "start_date").alias("department_id")))
    removed = _outcome(t).removed.select("business_entity_id")
    return (removed.join(latest, "business_entity_id", "left")
            .groupBy("department_id").agg(F.count(F.lit(1)).alias("terminations")))
