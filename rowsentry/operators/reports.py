"""Report helpers shared by the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsentry.functions.ids import number_rows


def newest_first(log: DataFrame, ts_col: str, id_col: str, position_col: str = "position") -> DataFrame:
    """Any log with ``position`` 1..n in the order newest ``ts_col`` first, ties by larger ``id_col``.

    The position is numbered with the range-partitioned numbering (no global window),
    and the result is sorted by it.
    """
    keyed = (log.withColumn("_neg_ts", -F.unix_micros(F.col(ts_col).cast("timestamp")))
             .withColumn("_neg_id", -F.col(id_col)))
    return (number_rows(keyed, ["_neg_ts", "_neg_id"], position_col)
            .drop("_neg_ts", "_neg_id").orderBy(position_col))


def newest_of_all(entries: DataFrame) -> DataFrame:
    """Entries of several logs with ``position`` 1..n: newest first, then by name of the log, then larger ids first."""
    keyed = (entries.withColumn("_neg_ts", -F.unix_micros(F.col("logged_at").cast("timestamp")))
             .withColumn("_neg_id", -F.col("entry_id")))
    return number_rows(keyed, ["_neg_ts", "log", "_neg_id"], "position").drop("_neg_ts", "_neg_id")


def latest(log: DataFrame, ts_col: str, id_col: str, n: int) -> DataFrame:
    """The n newest rows of a log (ties by larger id): a top-k, planned as TakeOrderedAndProject."""
    return log.orderBy(F.desc(ts_col), F.desc(id_col)).limit(n)


def quantile_rows(pop: DataFrame, col: str, qs: tuple[float, ...]) -> DataFrame:
    """One row (q, value) per requested quantile of ``col``; no rows for an empty population.

    percentile_approx keeps a mergeable sketch per partition; accuracy 10000 bounds
    the rank error by n / 10000.
    """
    arr = pop.agg(F.percentile_approx(col, list(qs), 10000).alias("vals"))
    return (arr.where(F.col("vals").isNotNull())
            .select(F.posexplode(F.col("vals")).alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
                    F.col("value").cast("double").alias("value")))
