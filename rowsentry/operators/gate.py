"""Statement verdicts: every statement is accepted or rejected as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsentry.functions.rules import reject_with, verdict_columns


def statement_verdicts(statements: DataFrame, rejected: DataFrame,
                       error: tuple[int, str], timed: bool = False) -> DataFrame:
    """One verdict row per distinct ``stmt_id`` of ``statements``.

    A statement is rejected with ``error`` when its id appears in ``rejected``.
    Both sides are reduced to distinct ids (map-side partial aggregation) and
    hash-partitioned on ``stmt_id``, so the final join needs no further shuffle.
    With ``timed``, the same pass over ``statements`` also gives each verdict its ``stmt_ts``.
    """
    stmts = (statements.groupBy("stmt_id").agg(F.max("stmt_ts").alias("stmt_ts")) if timed
             else statements.select("stmt_id").distinct())
    bad = rejected.select("stmt_id").distinct().withColumn("_rejected", F.lit(True))
    flag = F.coalesce(F.col("_rejected"), F.lit(False))
    code, message = reject_with(flag, error)
    return stmts.join(bad, "stmt_id", "left").select("stmt_id", *verdict_columns(code, message), *stmts.columns[1:])


def split_by_verdict(rows: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of accepted statements, rows of rejected statements)."""
    rejected = verdicts.where(~F.col("accepted")).select("stmt_id")
    return (rows.join(rejected, "stmt_id", "left_anti"),
            rows.join(rejected, "stmt_id", "left_semi"))


def first_rejection(first: DataFrame, *later: DataFrame) -> DataFrame:
    """Combine verdicts of rules applied in order: a statement takes the first rejection.

    Each input has one row per statement with stmt_id, accepted, error_code, error_message. A statement may be
    missing from later rules (it never reached them). Verdicts are partitioned by statement already, so
    joining them moves no rows. Further columns of ``first`` stay.
    """
    further = [c for c in first.columns if c not in ("stmt_id", "accepted", "error_code", "error_message")]
    out = first.select("stmt_id", "error_code", "error_message", *further)
    for verdicts in later:
        rule = verdicts.select("stmt_id", F.col("error_code").alias("_code"), F.col("error_message").alias("_message"))
        passed = F.col("error_code").isNull()
        out = out.join(rule, "stmt_id", "left").select(
            "stmt_id", F.when(passed, F.col("_code")).otherwise(F.col("error_code")).alias("error_code"),
            F.when(passed, F.col("_message")).otherwise(F.col("error_message")).alias("error_message"), *further)
    return out.select("stmt_id", *verdict_columns(F.col("error_code"), F.col("error_message")), *further)
