"""Running aggregates per key that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_chunks(df: DataFrame, first_order_col: str, chunks: int) -> Column:
    """A chunk number that never decreases along ``first_order_col``.

    The column (a number or a timestamp) is cut into ``chunks`` equal-width ranges
    between its minimum and maximum; the bounds come from one small aggregate.
    """
    c = F.col(first_order_col)
    is_time = df.schema[first_order_col].dataType.typeName() in ("timestamp", "timestamp_ntz")
    as_long = F.unix_micros(c.cast("timestamp")) if is_time else c.cast("long")
    row = df.agg(F.min(as_long).alias("lo"), F.max(as_long).alias("hi")).first()
    lo, hi = (row["lo"] or 0), (row["hi"] or 0)
    width = max(1, (hi - lo) // max(1, chunks) + 1)
    return F.floor((as_long - F.lit(lo)) / F.lit(width)).cast("long")


def running_sums_before(df: DataFrame, key_cols: list[str], chunk_col: str, order_cols: list[str],
                        sums: dict[str, Column]) -> DataFrame:
    """For each row, the sums of ``sums`` over the earlier rows of its key (exclusive).

    Two levels instead of one window per key: an exclusive running sum inside each
    (key, chunk), plus the total of all earlier chunks of the key. A hot key is thus
    spread over as many tasks as it has chunks; the per-chunk totals are tiny.
    ``chunk_col`` must never decrease along ``order_cols``.
    """
    inner = (Window.partitionBy(*key_cols, chunk_col).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, -1))
    local = df.select("*", *[F.coalesce(F.sum(expr).over(inner), F.lit(0)).alias(f"_loc_{name}")
                             for name, expr in sums.items()])
    totals = df.groupBy(*key_cols, chunk_col).agg(*[F.sum(expr).alias(f"_tot_{name}")
                                                    for name, expr in sums.items()])
    outer = Window.partitionBy(*key_cols).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key_cols, chunk_col,
                            *[F.coalesce(F.sum(f"_tot_{name}").over(outer), F.lit(0)).alias(f"_off_{name}")
                              for name in sums])
    joined = local.join(offsets, [*key_cols, chunk_col])
    return joined.select(*df.columns, *[(F.col(f"_loc_{name}") + F.col(f"_off_{name}")).alias(name)
                                        for name in sums])


def min_after(df: DataFrame, order_col: str, value_col: str, out_col: str, chunks: int = 1024) -> DataFrame:
    """For each row, the minimum of ``value_col`` over rows with a larger ``order_col``.

    One global window would run in a single task; instead each chunk of the order
    takes a window of its own, and the minimum of all later chunks comes from a
    table with one row per chunk.
    """
    chunk = order_chunks(df, order_col, chunks)
    keyed = df.withColumn("_chunk", chunk)
    inner = (Window.partitionBy("_chunk").orderBy(F.col(order_col).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    local = keyed.withColumn("_local", F.min(value_col).over(inner))
    per_chunk = keyed.groupBy("_chunk").agg(F.min(value_col).alias("_cmin"))
    later = Window.orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    tails = per_chunk.select("_chunk", F.min("_cmin").over(later).alias("_tail"))  # one row per chunk
    return (local.join(F.broadcast(tails), "_chunk")
            .withColumn(out_col, F.least(F.col("_local"), F.col("_tail")))
            .drop("_chunk", "_local", "_tail"))
