"""Schema-change event queries over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.operators import schema_events as ops
from rowsentry.operators.reports import newest_first
from rowsentry.operators.schema_change import alter_table_add_column, deliver_event
from rowsentry.plans.common import Tables
from rowsentry.sources.tables import table_path


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.parse_events(Tables(spark, base_dir).ddl_event)


def ddl_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """ALTER_TABLE, DROP_TABLE and ALTER_PROCEDURE events as database event log rows."""
    return ops.event_log(_parsed(spark, base_dir))


def ddl_event_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose XML cannot be read, whatever their type."""
    return ops.quarantine(_parsed(spark, base_dir))


def schema_events_by_object(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged events per object (NULL is a group) and type, with first and last time."""
    rows = ops.event_log_rows(_parsed(spark, base_dir))
    return (rows.groupBy("object_name", "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.min("logged_date").alias("first_at"),
                 F.max("logged_date").alias("last_at")))


def alter_product_table(spark: SparkSession, tables_dir: str, name: str = "temp_col", type_name: str = "int",
                        actor: str = "admin", as_of: dt.datetime = dt.datetime(2026, 9, 1)) -> DataFrame:
    """Add a column to the stored product table and deliver the change to the event feed.

    Returns the product table. Both tables are folders below ``tables_dir``; a column that exists is an
    error, and then neither changes.
    """
    feed = Tables(spark, tables_dir).raw("ddl_event")
    event_id = (feed.agg(F.max("event_id")).first()[0] or 0) + 1
    table, event = alter_table_add_column(spark, table_path(tables_dir, "product"), "product", name, type_name,
                                          actor, as_of, event_id)
    deliver_event(event, table_path(tables_dir, "ddl_event"))
    return table


def log_newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The database event log newest first, with its position in that order."""
    return newest_first(ops.event_log(_parsed(spark, base_dir)), "logged_date", "event_log_id")
