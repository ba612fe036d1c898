"""A corpus pipeline: documents in, tokens of clean, distinct and well-mixed documents out.

Every stage takes (spark, docs, tables_dir) and gets what the stage before it kept. ``run`` writes each
stage's rows as Parquet to the shared folder and reads them back, so a lost executor costs one stage at
most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsentry.functions.materialize import Scratch
from rowsentry.llm import language_id, mixing, piece_codec, simhash, suffix_dedup
from rowsentry.llm.common import read_corpus


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have; those without letters go."""
    return language_id.with_known_language(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return simhash.one_of_each_group(spark, docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages of 50 bytes or more that an earlier document has."""
    return suffix_dedup.without_repeats(spark, docs)


def target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that clean, rough and toxic text reach their target shares."""
    return mixing.mixed(spark, docs, mixing.domain_labels(spark, tables_dir))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return piece_codec.tokenized(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate documents", distinct_documents),
    ("repeated passages", distinct_passages),
    ("target mix", target_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, scratch = read_corpus(spark, tables_dir, "documents"), Scratch(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
