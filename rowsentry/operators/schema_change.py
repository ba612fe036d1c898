"""Adding a nullable column to a stored table, and the schema-change event it emits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsentry import schemas
from rowsentry.functions.xml_events import alter_table_event
from rowsentry.sources.tables import record_added_column


class ColumnExists(ValueError):
    """The column to add is already in the table."""


def add_nullable_column(df: DataFrame, name: str, type_name: str) -> DataFrame:
    """``df`` plus a column that is NULL in every row."""
    if name in df.columns:
        raise ColumnExists(f"column {name} already exists")
    return df.withColumn(name, F.lit(None).cast(type_name))


def alter_table_add_column(spark: SparkSession, table_dir: str, table_name: str, name: str, type_name: str,
                           actor: str, as_of: dt.datetime, event_id: int) -> tuple[DataFrame, DataFrame]:
    """Add a nullable column to a parquet table folder without rewriting its data.

    One empty parquet file carrying the extended schema is added to the folder, and the column is
    recorded beside it; existing rows read NULL in the new column.
    Returns the table as now read, and the ALTER_TABLE event (a ``ddl_event`` row).
    """
    current = spark.read.option("mergeSchema", "true").parquet(table_dir)
    extended = add_nullable_column(current, name, type_name)
    extended.limit(0).coalesce(1).write.mode("append").parquet(table_dir)
    record_added_column(spark, table_dir, name, type_name)
    table = spark.read.option("mergeSchema", "true").parquet(table_dir)
    command = f"ALTER TABLE {table_name} ADD {name} {type_name.upper()} NULL"
    event = spark.createDataFrame(
        [(event_id, alter_table_event(table_name, command), actor, as_of, as_of)], schemas.DDL_EVENT)
    return table, event


def deliver_event(event: DataFrame, feed_dir: str) -> None:
    """Add a schema-change event to the folder of the ``ddl_event`` feed."""
    event.coalesce(1).write.mode("append").parquet(feed_dir)
