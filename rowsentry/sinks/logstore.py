"""Append-only logs and table snapshots in a folder, written batch by batch.

Layout under ``root``::

    <table>/data/batch_id=<n>/attempt=<a>/*.parquet   rows appended (or snapshot written) by batch n
    <table>/_commits/<n>.json             {"batch_id", "attempt", "rows", "max_id"} (written last)

A batch becomes visible only when its commit file exists, and only the attempt it
names is read. A batch that failed half-way is simply written again as a new
attempt (nothing an earlier run wrote is deleted or overwritten) and a batch that
already committed is skipped: a rerun adds nothing. Ids continue from the largest
id of the committed batches, read from the small commit files rather than the log.
Commit files are written and listed through the Hadoop FileSystem API (no Spark
job), so they work on any shared file system the cluster uses.
Parquet offers no multi-table transaction; readers may see one table a batch ahead
of another while a batch is being written.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsentry import schemas
from rowsentry.functions.ids import number_rows

class BatchRefused(ValueError):
    """A batch breaks a NOT NULL or length rule of its log."""


class LogStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- paths and commits -------------------------------------------------------
    def _data(self, table: str) -> str:
        return f"{self.root}/{table}/data"

    def _commits_path(self, table: str) -> str:
        return f"{self.root}/{table}/_commits"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return fs.exists(hpath)

    def commits(self, table: str) -> dict[int, tuple[int, int | None]]:
        """batch_id -> (rows, max_id) of committed batches."""
        return {b: (m["rows"], m["max_id"]) for b, m in self._commit_files(table).items()}

    def _attempt_path(self, table: str, batch_id: int, attempt: str) -> str:
        return f"{self._data(table)}/batch_id={batch_id}/attempt={attempt}"

    def _committed_paths(self, table: str, before: int | None = None) -> dict[int, str]:
        return {b: self._attempt_path(table, b, m["attempt"]) for b, m in self._commit_files(table).items()
                if before is None or b < before}

    def _commit_files(self, table: str) -> dict[int, dict]:
        return {int(meta["batch_id"]): meta for meta in self._json_files(self._commits_path(table)).values()}

    def _json_files(self, folder: str) -> dict[str, dict]:
        fs, hpath = self._fs(folder)
        if not fs.exists(hpath):
            return {}
        out = {}
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if not name.endswith(".json"):
                continue
            stream = fs.open(status.getPath())
            try:
                reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                    self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
                meta = json.loads(reader.readLine())
            finally:
                stream.close()
            out[name] = meta
        return out

    def is_committed(self, table: str, batch_id: int) -> bool:
        return self._exists(f"{self._commits_path(table)}/{batch_id}.json")

    def next_id(self, table: str, batch_id: int, floor: int = 0) -> int:
        """Largest id of committed batches other than ``batch_id`` (``floor`` when none is larger)."""
        ids = [m for b, (_, m) in self.commits(table).items() if b != batch_id and m is not None]
        return max(ids + [floor])

    def _commit(self, table: str, batch_id: int, attempt: str, rows: int, max_id: int | None) -> None:
        self._write_json(f"{self._commits_path(table)}/{batch_id}.json",
                         {"batch_id": batch_id, "attempt": attempt, "rows": rows, "max_id": max_id})

    def _write_json(self, path: str, content: dict) -> None:
        fs, hpath = self._fs(path)
        out = fs.create(hpath, False)  # a second commit of the same batch fails instead of replacing it
        try:
            out.write(json.dumps(content).encode("utf-8"))
        finally:
            out.close()

    # ---- reading -----------------------------------------------------------------------
    def read(self, table: str, schema: T.StructType | None = None, before: int | None = None) -> DataFrame:
        """All committed rows of a log (uncommitted batch folders are ignored)."""
        schema = schema or schemas.LOGS[table]["schema"]
        paths, archives = self._committed_paths(table, before), self._archives(table)
        moved = {b: p for b, p in paths.items() if archives and b in archives[-1]["batches"]}
        whole = [p for b, p in sorted(paths.items()) if b not in moved]
        rows = self.spark.read.schema(schema).parquet(*whole) if whole else self.spark.createDataFrame([], schema)
        if not moved:
            return rows
        time = F.col(archives[-1]["column"])  # rows before the archive's end live there
        left = self.spark.read.schema(schema).parquet(*moved.values()).where(
            time.isNull() | (time >= F.lit(archives[-1]["keep_from"]).cast("timestamp_ntz")))
        return left.unionByName(rows) if whole else left

    # ---- archives ----------------------------------------------------------------------
    def _archives(self, table: str) -> list[dict]:
        """What has been archived so far, oldest first: {"column", "keep_from", "batches", "attempt"}."""
        found = self._json_files(f"{self.root}/{table}/_archives")
        return [found[name] for name in sorted(found)]

    def archive(self, table: str, time_col: str, keep_from: dt.datetime) -> bool:
        """Move the rows with ``time_col`` before ``keep_from`` into the table's archive, by month.

        They become invisible in the log at the moment at which the archive is complete. Ids don't change,
        and new rows go on after the largest one ever given. False if there was nothing more to move, as in a
        rerun. Batches appended later stay whole, whatever their times, until the next archive.
        """
        known, text, batches = self._archives(table), keep_from.isoformat(), sorted(self._commit_files(table))
        if known:
            text = max(text, known[-1]["keep_from"])
            if text == known[-1]["keep_from"] and batches == known[-1]["batches"]:
                return False
        attempt = uuid.uuid4().hex
        old = self.read(table).where(F.col(time_col) < F.lit(text).cast("timestamp_ntz"))
        old.withColumn("month", F.trunc(F.to_date(time_col), "month")).write.partitionBy("month").parquet(f"{self.root}/{table}/archive/{attempt}")
        self._write_json(f"{self.root}/{table}/_archives/{len(known):06d}.json", {"column": time_col, "keep_from": text, "batches": batches, "attempt": attempt})
        return True

    def archived(self, table: str) -> DataFrame:
        """The archived rows of a log, with their ``month``."""
        schema = T.StructType([*schemas.LOGS[table]["schema"].fields, T.StructField("month", T.DateType())])
        rows = self.spark.createDataFrame([], schema)
        for made in self._archives(table):
            rows = rows.unionByName(self.spark.read.schema(schema).parquet(f"{self.root}/{table}/archive/{made['attempt']}"))
        return rows

    def latest_snapshot(self, table: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
        """The most recent committed snapshot of a table (older than ``before``), or None."""
        committed = self._committed_paths(table, before)
        if not committed:
            return None
        return self.spark.read.schema(schema).parquet(committed[max(committed)])

    def keys_in_range(self, table: str, rows: DataFrame, keys: list[str], before: int) -> DataFrame:
        """Keys already logged by earlier batches, read only within the range of the
        first key column found in ``rows``, so parquet statistics skip the rest of a
        growing log."""
        logged = self.read(table, before=before).select(*keys)
        lo_hi = rows.agg(F.min(keys[0]).alias("lo"), F.max(keys[0]).alias("hi")).first()
        if lo_hi["lo"] is None:
            return logged.limit(0)
        return logged.where(F.col(keys[0]).between(lo_hi["lo"], lo_hi["hi"]))

    # ---- writing -----------------------------------------------------------------------
    def conform(self, table: str, rows: DataFrame) -> DataFrame:
        """Select the declared columns in order; omitted columns take their default."""
        spec = schemas.LOGS[table]
        cols = []
        for field in spec["schema"].fields:
            if field.name in rows.columns:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            else:
                default = spec["defaults"].get(field.name)
                cols.append(F.lit(default).cast(field.dataType).alias(field.name))
        return rows.select(*cols)

    def _rule_tests(self, table: str) -> dict:
        spec = schemas.LOGS[table]
        tests = {f"null_{c}": F.col(c).isNull() for c in spec["not_null"]}
        tests.update({f"long_{c}": F.char_length(F.col(c)) > n for c, n in spec["lengths"].items()})
        return tests

    def _remove(self, path: str) -> None:
        fs, hpath = self._fs(path)
        fs.delete(hpath, True)

    def append(self, table: str, rows: DataFrame, batch_id: int,
               order_cols: list[str] | None = None, unique_keys: list[str] | None = None,
               id_floor: int = 0) -> bool:
        """Append one batch; returns False when the batch had already committed.

        Ids (when the log has an id column) are numbered from the last committed id
        in ``order_cols`` order (default: the log's declared order). With
        ``unique_keys``, rows whose key an earlier batch already logged are dropped.
        Ids never start below ``id_floor`` + 1 (for logs that extend a stored table).
        """
        if self.is_committed(table, batch_id):
            return False
        spec = schemas.LOGS[table]
        if unique_keys and self.commits(table):
            rows = rows.join(self.keys_in_range(table, rows, unique_keys, batch_id), unique_keys, "left_anti")
        id_col = spec["id"]
        if id_col:
            base = rows.drop(id_col) if id_col in rows.columns else rows
            numbered = number_rows(base, order_cols or spec["order"], id_col,
                                   self.next_id(table, batch_id, id_floor))
            staged = self.conform(table, numbered)
        else:
            staged = self.conform(table, rows)
        # The batch folder stays invisible until its commit file exists, so the rows are
        # written first and checked from the written files together with the commit
        # statistics (one pass); a refused batch's folder is removed again.
        attempt = uuid.uuid4().hex
        path = self._attempt_path(table, batch_id, attempt)
        staged.write.parquet(path)
        written = self.spark.read.parquet(path)
        tests = self._rule_tests(table)
        stats = written.agg(F.count(F.lit(1)).alias("_n"),
                            (F.max(id_col) if id_col else F.lit(None).cast("bigint")).alias("_m"),
                            *[F.sum(F.when(t, 1).otherwise(0)).alias(k) for k, t in tests.items()]).first()
        broken = {k: stats[k] for k in tests if stats[k]}
        if broken:
            self._remove(path)  # this call's own attempt folder
            raise BatchRefused(f"{table}: batch refused, rule breaks {broken}")
        self._commit(table, batch_id, attempt, stats["_n"], stats["_m"])
        return True

    def write_snapshot(self, table: str, df: DataFrame, batch_id: int) -> bool:
        """Write a whole new version of a table as batch ``batch_id`` (skipped if committed)."""
        if self.is_committed(table, batch_id):
            return False
        attempt = uuid.uuid4().hex
        path = self._attempt_path(table, batch_id, attempt)
        df.write.parquet(path)
        n = self.spark.read.parquet(path).count()
        self._commit(table, batch_id, attempt, n, None)
        return True
