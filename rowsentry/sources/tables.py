"""Reading base tables and change feeds with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsentry import schemas
from rowsentry.functions.materialize import Scratch

_FOOTERS_AT_ONCE = 16
ADDED = "_added_columns"  # beside a table's files; Spark skips names with an underscore


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def added_columns(spark: SparkSession, path: str) -> list[T.StructField]:
    """The nullable columns that a table gained after its schema was declared, oldest first."""
    record = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{ADDED}")
    if not record.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(record):
        return []
    rows = spark.read.schema("place int, name string, type string").json(f"{path}/{ADDED}").orderBy("place").collect()
    return [field for r in rows for field in T.StructType.fromDDL(f"`{r['name']}` {r['type']}").fields]


def record_added_column(spark: SparkSession, path: str, name: str, type_name: str) -> None:
    """Note that a table has a new column, so that files with and without it are accepted from now on."""
    place = len(added_columns(spark, path))
    spark.createDataFrame([(place, name, type_name)], "place int, name string, type string").coalesce(1).write.mode("append").json(f"{path}/{ADDED}")


def check_schema(found: T.StructType, declared: T.StructType, what: str, added: list[T.StructField] = ()) -> None:
    """Refuse, rather than coerce, data whose columns or types differ from the declaration.

    A file may lack the newest of the ``added`` columns: it was written before they were.
    """
    known = _shape(T.StructType([*declared.fields, *added]))
    if not len(declared) <= len(found) <= len(known) or _shape(found) != known[:len(found)]:
        raise SchemaMismatch(f"{what}: columns/types {_shape(found)} differ from the declared {known}")


def read_declared(spark: SparkSession, path: str, declared: T.StructType, what: str) -> DataFrame:
    """Read arriving parquet files, refusing them all if one differs from ``declared``.

    Every file's own footer is compared: a merged schema would hide a missing column or a narrower decimal.
    Columns that the table gained later are read as well, and are NULL in files from before.
    """
    added = added_columns(spark, path)
    rows = spark.read.schema(T.StructType([*declared.fields, *added])).parquet(path)

    def check(file: str) -> None:
        check_schema(spark.read.parquet(unquote(file)).schema, declared, f"{what} ({file})", added)

    with ThreadPool(_FOOTERS_AT_ONCE) as pool:
        pool.map(check, rows.inputFiles())
    return rows


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the engine's tables from ``base_dir/<name>.parquet`` with its declared schema.

    The files passed the intake, so one footer is compared here rather than all of them.
    """
    path, declared = table_path(base_dir, name), schemas.TABLES[name]
    added = added_columns(spark, path)
    check_schema(spark.read.parquet(path).schema, declared, name, added)
    return spark.read.schema(T.StructType([*declared.fields, *added])).parquet(path)


def drop_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key. Redelivered copies are identical, so any copy may stay.

    Few rows have copies, so each is shuffled and sorted once: ``dropDuplicates`` would also sort whole
    rows before the shuffle, and aggregate them column by column.
    """
    before = F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(*keys))  # NULL in the first row of a key
    return df.withColumn("_copy", before).where(F.col("_copy").isNull()).drop("_copy")


@dataclass
class Intake:
    rows: DataFrame        # one row per key of consistent statements
    quarantine: DataFrame  # every distinct row of inconsistent statements
    copies: DataFrame      # one row per key delivered more than once: key columns + copies


def feed_intake(df: DataFrame, keys: list[str], statement_cols: list[str],
                required_when: list[tuple] | None = None) -> Intake:
    """Drop redelivered copies and quarantine statements whose rows disagree.

    ``statement_cols`` must be equal on every row of a statement.
    ``required_when`` lists ``(condition, column)`` pairs: a row matching the
    condition must have the column non-NULL, else its statement is quarantined.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    copies = counted.where(F.col("copies") > 1)
    if "stmt_id" not in keys or not (statement_cols or required_when):
        distinct_rows = drop_copies(df, keys)
        return Intake(distinct_rows, distinct_rows.limit(0), copies)
    checks = [F.min(c) != F.max(c) for c in statement_cols]
    # min and max skip NULLs: a NULL next to a value is also a disagreement.
    checks += [(F.count(F.col(c)) > 0) & (F.count(F.col(c)) < F.count(F.lit(1))) for c in statement_cols]
    for cond, col in required_when or []:
        checks.append(F.max(F.when(cond & F.col(col).isNull(), F.lit(1)).otherwise(F.lit(0))) == 1)
    bad_flag = checks[0]
    for c in checks[1:]:
        bad_flag = bad_flag | c  # NULL only where all values are NULL, which agree
    # Copies can't disagree, so the ids are found without removing them. Once they are written, whole rows
    # are shuffled a single time: to drop their copies.
    bad = Scratch(df.sparkSession, "intake").write(
        df.groupBy("stmt_id").agg(bad_flag.alias("bad")).where(F.col("bad")).select("stmt_id"), "inconsistent")
    return Intake(*(drop_copies(df.join(bad, "stmt_id", how).select(*df.columns), keys) for how in ("left_anti", "left_semi")), copies)


def write_intake(intake: Intake, folder: str) -> DataFrame:
    """Write an intake's ``rows``, ``quarantine`` and ``copies`` tables to a new folder; returns the rows."""
    for name in ("quarantine", "copies", "rows"):
        getattr(intake, name).write.parquet(f"{folder}/{name}")
    return intake.rows.sparkSession.read.parquet(f"{folder}/rows")


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a change feed with its declared schema and drop redelivered copies."""
    keys, _ = schemas.FEEDS[name]
    return drop_copies(read_table(spark, base_dir, name), keys)
