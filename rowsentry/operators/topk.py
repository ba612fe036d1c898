"""Top-k rows per group that stays balanced when one group holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (which must be a total order).

    Rows are first cut to ``k`` per (group, salt) — the salt spreads a hot group over
    ``salt_buckets`` tasks — and only the survivors, at most ``k * salt_buckets``
    per group, meet in the final per-group window.
    """
    salt = F.pmod(F.xxhash64(*[c for c in order]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = (salted.withColumn("_rk", F.row_number().over(
        Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
             .where(F.col("_rk") <= k).drop("_rk", "_salt"))
    return (first.withColumn("_rk", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
            .where(F.col("_rk") <= k).drop("_rk"))
