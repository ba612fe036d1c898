"""What the corpus operators share: reading, packing, and components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.functions.materialize import Scratch
from rowsentry.sources.tables import table_path


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (documents, embeddings, labels, ...) in a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def components(spark: SparkSession, links: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Connected components of ``links`` (a bigint, b bigint): one row (id, component_id) per linked id.

    ``component_id`` is the smallest id of the component. Alternates two steps until the table
    stops changing: every id hands its larger neighbours, then its smaller ones, the smallest id it
    knows. Chains halve in each turn, so the number of turns grows with the logarithm of their
    length. Every turn is written to the shared folder; no id collects its neighbours in one row.
    """
    scratch = scratch or Scratch(spark, "components")
    edges = scratch.write(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                          .distinct(), "links")
    before, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .unionByName(least.where("m < u").select("u", F.col("m").alias("v"))).distinct())
        edges = scratch.write(larger, f"larger-{turn}")
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = scratch.write(smaller, f"smaller-{turn}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before, turn = now, turn + 1
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
            .unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component_id"))).distinct())
