"""Intermediate tables of rows that hold megabytes each."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rowsentry.functions.materialize import Scratch


def test_long_rows_are_stored_in_small_row_groups(spark):
    scratch = Scratch(spark, "long-rows")
    rows = spark.range(0, 40, 1, 1).select("id", F.expr("encode(array_join(transform(sequence(1, 30000), i -> sha2(string(i * 100 + id), 256)), ''), 'UTF-8') AS data"))
    back = scratch.write(rows, "rows", long_rows=True)
    assert back.agg(F.sum(F.octet_length("data"))).first()[0] == 40 * 30_000 * 64
    (file,) = glob.glob(f"{scratch.root.removeprefix('file:')}/rows/part-*.parquet")
    groups = pq.ParquetFile(file).metadata
    assert max(groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)) < 24 << 20
