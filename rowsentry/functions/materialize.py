"""Intermediate tables written to the cluster-shared folder to cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rowsentry.session import shared_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LONG_ROWS = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.block.size.row.check.min": 1,
              "parquet.block.size.row.check.max": 1, "parquet.block.size": 16 << 20}


class Scratch:
    """A folder of intermediate parquet tables below ``spark.checkpoint.dir``.

    Writing a table and reading it back cuts the lineage like ``checkpoint()``, but
    computes the input once (an uncached ``checkpoint()`` runs it for the action and
    again for the checkpoint files), and the files survive the loss of any executor.
    The shuffle files of a written table are removed once it is complete.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/rowsentry-work/{purpose}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str, long_rows: bool = False) -> DataFrame:
        """Write ``df`` and read it back. ``long_rows`` is for rows of megabytes: pages and row groups then end
        by size after any row, while they hold a hundred rows at least by default, all in memory at once."""
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.options(**(_LONG_ROWS if long_rows else {})).parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        return self.spark.read.parquet(path)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a folder below the shared one that no other run uses."""
    return f"{shared_dir(spark)}/rowsentry-tables/{purpose}-{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, table: str, folder: str | None = None) -> DataFrame:
    """Write a whole new version of a table to a new folder; returns it as read back."""
    path = folder or new_folder(df.sparkSession, table)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
