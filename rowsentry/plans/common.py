"""Table access shared by the query plans: each plan reads a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from rowsentry import schemas
from rowsentry.session import apply_engine_conf
from rowsentry.sources.tables import drop_copies, read_table


class Tables:
    """Lazy access to the tables under one folder; feeds come back without copies."""

    def __init__(self, spark: SparkSession, base_dir: str):
        apply_engine_conf(spark)  # UTC session time and ANSI arithmetic, which the rules assume
        self.spark = spark
        self.base_dir = base_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def feed(self, name: str, where: Column | None = None, columns: list[str] | None = None) -> DataFrame:
        """A feed without redelivered copies, optionally filtered and narrowed.

        Copies are identical rows, so a row filter gives the same result before or
        after copy removal; applying it first lets it reach the parquet scan and
        keeps filtered-out rows out of the de-duplication shuffle. With ``columns``
        (which must include the row key) copies are removed by a ``distinct`` over
        just those columns: equivalent for identical copies, read with column
        pruning, and planned as a hash aggregation (keeping the first value of a
        string or wide decimal column would need a sort-based aggregation).
        """
        keys, _ = schemas.FEEDS[name]
        raw = self.raw(name)
        rows = raw if where is None else raw.where(where)
        if columns is not None:
            missing = [k for k in keys if k not in columns]
            if missing:
                raise ValueError(f"columns must include the row key {keys}")
            return rows.select(*columns).distinct()
        return drop_copies(rows, keys)

    def inventory(self) -> DataFrame:
        """Inventory without its exact copies: one row per (product_id, location_id)."""
        return self.raw("product_inventory").dropDuplicates(["product_id", "location_id"])

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.FEEDS:
            # every column of the feed: copy removal by a hash-aggregated distinct
            return self.feed(name, columns=schemas.TABLES[name].fieldNames())
        if name in schemas.TABLES:
            return self.raw(name)
        raise AttributeError(name)
