"""Consecutive ids (1..n in a given order) without sending all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rowsentry.functions.materialize import Scratch

_SAMPLES_PER_RANGE = 50
_ROWS_PER_RANGE = 100_000
_PLACE_BITS = 33  # of monotonically_increasing_id, below the number of the partition


def range_of(df: DataFrame, order_cols: list[str], ranges: int) -> Column:
    """The number of a row's range in ``order_cols`` order, for about ``ranges`` ranges of similar size.

    The bounds come from a fixed sample of the keys, so a row's range follows from its values alone,
    however often and in whatever partitions the rows are computed.
    """
    bounds = sample_keys(df, order_cols, ranges * _SAMPLES_PER_RANGE)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    if not bounds:
        return F.lit(0)
    keys = df.select(*order_cols)
    types = {f.name: f.dataType for f in keys.schema.fields}
    known = F.array(*(F.struct(*(F.lit(row[c]).cast(types[c]).alias(c) for c in order_cols)) for row in bounds))
    own = F.struct(*(F.col(c).alias(c) for c in order_cols))
    # binary search for how many bounds are not above the row
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        at + step > len(bounds), at).when(F.get(known, at + step - 1) <= own, at + step).otherwise(at))


def hash_sample(df: DataFrame, key_cols: list[str], size: int) -> DataFrame:
    """About ``size`` rows of ``df``: those whose key has a hash below a bound that follows from the row count.

    Every partition keeps only its share, so the sample doesn't grow with the table or its partitions.
    """
    share = size / max(df.count(), 1)
    return df if share >= 1 else df.where(F.xxhash64(*key_cols) < F.lit(int((share - 0.5) * 2 ** 64)))


def sample_keys(df: DataFrame, key_cols: list[str], size: int) -> list[Row]:
    """The keys of a ``hash_sample``, in order."""
    return hash_sample(df, key_cols, size).agg(F.sort_array(F.collect_list(F.struct(*key_cols)))).first()[0]


def number_rows(df: DataFrame, order_cols: list[str], id_col: str,
                offset: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = offset + 1..n following ``order_cols`` (which must be unique).

    The rows are sorted into ranges of the order and written to the shared folder with their place in
    their range, so recomputed partitions can't change an id. The sizes of the ranges before it (one row
    for each, so a bounded broadcast) are added. Up to ``_ROWS_PER_RANGE`` rows are one range, unless
    ``partitions`` asks for more.
    """
    spark = df.sparkSession
    cols = df.columns
    scratch = Scratch(spark, "numbered")
    rows = scratch.write(df, "rows")
    off = offset if isinstance(offset, Column) else F.lit(offset)
    ranges = partitions or min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // _ROWS_PER_RANGE))
    if ranges <= 1:
        place = F.row_number().over(Window.orderBy(*order_cols))
        return rows.select(*cols, (off.cast("bigint") + place).cast("bigint").alias(id_col))
    # the upper bits of ``_at`` are the number of the range, the lower ones count its rows from 0
    placed = scratch.write(rows.repartitionByRange(ranges, *order_cols).sortWithinPartitions(*order_cols)
                           .withColumn("_at", F.monotonically_increasing_id()), "placed")
    own_range = F.shiftright("_at", _PLACE_BITS)
    starts = (placed.groupBy(own_range.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(
                  Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("_range", "_start"))
    place = F.col("_at").bitwiseAND((1 << _PLACE_BITS) - 1) + 1
    return (placed.withColumn("_range", own_range).join(F.broadcast(starts), "_range")
            .select(*cols, (off.cast("bigint") + F.col("_start") + place).cast("bigint").alias(id_col)))
