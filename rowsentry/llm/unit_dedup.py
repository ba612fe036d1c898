"""Removal of repeated lines and sentences: of all equal ones in a corpus, only the first stays.

A passage may stand in other texts with its lines broken at other places. Its sentences are the same
there, so whole sentences are compared as well, wherever lines end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.functions.materialize import Scratch
from rowsentry.llm.common import read_corpus

_PARAGRAPH = r"\n[^\S\n]*\n\s*"
BREAKS = {"line": r"\n", "paragraph": _PARAGRAPH, "sentence": rf"""[.!?]["')\]]*\s+|{_PARAGRAPH}"""}
# Units and their least number of words. Short sentences ("Thank you.") belong to the text around them.
UNITS = {"line": 1, "sentence": 5}


def unit_spans(text: str, unit: str = "line") -> Iterator[tuple[int, int]]:
    """Begin and end (in characters) of each unit; the break after a unit belongs to it."""
    begin = 0
    for found in re.finditer(BREAKS[unit], text):
        yield begin, found.end()
        begin = found.end()
    if begin < len(text):
        yield begin, len(text)


def repeated_units(spark: SparkSession, docs: DataFrame, units: dict[str, int]) -> DataFrame:
    """(doc_id, spans): begin and end characters, in turn, of units that stand earlier in the corpus.

    Units are equal if they agree after lower-casing and joining white space, whatever their kinds. The
    first one by (doc_id, position) stays, also among repeats in one document. Blank units always stay,
    and so do those with fewer words than ``units`` gives for their kind; a text without blanks between
    words has one word a line.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digest, begins, ends = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                least: dict[tuple[int, int], int] = {}
                for unit, words in units.items():
                    for span in unit_spans(text, unit):
                        least[span] = min(words, least.get(span, words))
                for (begin, end), most in least.items():
                    words = text[begin:end].lower().split()
                    if len(words) >= max(most, 1):
                        ids.append(doc_id), begins.append(begin), ends.append(end)
                        digest.append(hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([pa.array(digest, pa.binary()), *(pa.array(x, pa.int64()) for x in (ids, begins, ends))],
                                             names=["digest", "doc_id", "begin", "end"])

    found = Scratch(spark, "units").write(
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .mapInArrow(digests, "digest binary, doc_id bigint, begin bigint, end bigint"), "digests")
    firsts = (found.groupBy("digest").agg(F.min(F.struct("doc_id", "begin")).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "first"))
    return (found.join(firsts, "digest").where(F.struct("doc_id", "begin") != F.col("first"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans")))


def keep_first_units(spark: SparkSession, docs: DataFrame, units: dict[str, int] = UNITS) -> DataFrame:
    """(doc_id, text, removed): each text without its repeated units, and where those stood in the original.

    ``docs`` needs doc_id (unique, not null) and text. A null text stays null; a text that consists
    of repeats becomes empty. ``removed`` is null where nothing went.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, at, left, gone = text.as_py(), 0, [], []
                for span in spans.as_py() or []:  # those of lines and sentences may overlap
                    if gone and span["begin"] <= at:
                        gone[-1]["end"] = max(at, span["end"])
                    else:
                        left.append(text[at:span["begin"]])
                        gone.append(span)
                    at = gone[-1]["end"]
                texts.append("".join(left) + text[at:] if gone else text)
                removed.append(gone or None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, batch.column(2).type)],
                                             names=["doc_id", "text", "removed"])

    removed = repeated_units(spark, docs, units)
    return (docs.select(F.col("doc_id").cast("bigint"), "text").join(removed, "doc_id", "left")
            .mapInArrow(cut, "doc_id bigint, text string, removed array<struct<begin:bigint,end:bigint>>"))


def first_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier document, or an earlier part of it, has."""
    return keep_first_units(spark, read_corpus(spark, tables_dir, "documents"))
