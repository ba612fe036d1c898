"""Lines that many documents share, removed by a bitmap for each document.

The digests of all lines are sorted once over ranges of (digest, document), so even the rows of one very
common line lie in many ranges. A task streams its range and sees how many documents share a line. Only
the first and the last line of a range can go on in its neighbours: those wait until the ranges are
compared. What comes out is a compressed bitmap of the lines to keep, and no text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.functions.materialize import Scratch
from rowsentry.llm.common import read_corpus

BLANKS = b" \t\n\v\f\r"
MIN_DOCS = 10
_DIGESTS = "digest binary, doc_id bigint, lines array<int>"
_SHARED = "doc_id bigint, lines array<int>, first boolean, open binary, docs int"


def line_digests(docs: DataFrame) -> DataFrame:
    """(digest, doc_id, lines): the numbers of a document's equal lines, and a row without digest for their count.

    Lines are equal if they agree after stripping blanks and lower-casing A-Z; blank lines have no digest.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, ids, lines = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                places: dict[bytes, list[int]] = {}
                n = -1
                for n, line in enumerate((text.as_py() or b"").lower().split(b"\n")):
                    key = line.strip(BLANKS)
                    if key:
                        places.setdefault(xxhash.xxh3_128_digest(key), []).append(n)
                digests += [None, *places]
                ids += [doc_id] * (len(places) + 1)
                lines += [[n + 1], *places.values()]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(ids, pa.int64()),
                                              pa.array(lines, pa.list_(pa.int32()))], names=["digest", "doc_id", "lines"])

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, _DIGESTS)


def _shared_in_range(min_docs: int):
    """Stream rows sorted by (digest, doc_id); the lines of ``min_docs`` documents or more come out.

    ``first`` marks the first document of a line. The lines at both ends of the range may go on in others.
    Of these, rows that are not decided carry the digest in ``open``, and so does a row without ``lines``
    that stands for those that are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: pa.RecordBatch, first, open_: list[bytes | None], docs) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([rows.column(1), rows.column(2), pa.array(first, pa.bool_()), pa.array(open_, pa.binary()),
                                               pa.array(docs, pa.int32())], names=["doc_id", "lines", "first", "open", "docs"])

        def stand_in(key: bytes, doc_id: int) -> pa.RecordBatch:
            row = pa.RecordBatch.from_pylist([{"key": key, "doc_id": int(doc_id), "lines": None}],
                                             pa.schema([("key", pa.binary()), ("doc_id", pa.int64()), ("lines", pa.list_(pa.int32()))]))
            return out(row, [False], [key], [min_docs])

        # the line at hand: its rows if it has too few documents so far, else its digest and first document
        waiting, decided, at_start = None, None, True
        for batch in batches:
            if waiting is not None:
                batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
            if not batch.num_rows:
                continue
            keys, doc = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            digest = np.frombuffer(b"".join(keys), "V16")
            change = np.r_[True, digest[1:] != digest[:-1]]
            begins = np.flatnonzero(change)
            new = (change | np.r_[True, doc[1:] != doc[:-1]]).astype(np.int32)
            shared, lead = np.add.reduceat(new, begins) >= min_docs, doc[begins]
            if decided and decided[0] == keys[0]:
                shared[0], lead[0] = True, decided[1]
            elif decided:
                yield from [stand_in(*decided)] if at_start else []
                at_start = False
            line = np.cumsum(change) - 1
            first, taken, open_ = doc == lead[line], shared[line], np.zeros(len(doc), bool)
            if at_start:  # an earlier range may have the line's first document
                open_ = (line == 0) & (first | ~shared[0])
                if len(begins) == 1 and not shared[0]:
                    open_[:] = False
                elif len(begins) > 1 and shared[0]:
                    yield stand_in(keys[0], lead[0])
            rows = np.flatnonzero(taken | open_)
            yield out(batch.take(pa.array(rows)), first[rows], [keys[i] if open_[i] else None for i in rows], new[rows])
            decided = (keys[-1], lead[-1]) if shared[-1] else None
            waiting = None if decided else batch.slice(begins[-1])
            at_start = at_start and len(begins) == 1
        if decided:
            yield stand_in(*decided)
        elif waiting is not None:
            n = waiting.num_rows
            doc = waiting.column(1).to_numpy()
            yield out(waiting, [False] * n, waiting.column(0).to_pylist(), np.r_[1, doc[1:] != doc[:-1]])

    return run


def shared_lines(spark: SparkSession, digests: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, lines, first) of every line in ``min_docs`` documents or more; ``first``: whether it is the smallest doc_id."""
    scratch = Scratch(spark, "shared-lines")
    ranges = digests.where("digest IS NOT NULL").repartitionByRange("digest", "doc_id").sortWithinPartitions("digest", "doc_id")
    found = scratch.write(ranges.mapInArrow(_shared_in_range(min_docs), _SHARED), "found")
    # every range leaves two digests open, with fewer than min_docs documents each
    waiting = found.where("open IS NOT NULL")
    totals = waiting.groupBy("open").agg(F.sum("docs").alias("total"), F.min("doc_id").alias("least")).where(F.col("total") >= min_docs)
    settled = (waiting.where("lines IS NOT NULL").join(totals, "open")
               .select("doc_id", "lines", (F.col("doc_id") == F.col("least")).alias("first")))
    return found.where("open IS NULL").select("doc_id", "lines", "first").unionByName(settled)


def keep_bitmaps(spark: SparkSession, docs: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """(doc_id, n_lines, n_dropped, keep): which lines of each document stay, as a compressed bitmap.

    A line goes if at least ``min_docs`` documents have it; with ``keep_first`` its first occurrence, by
    document and position, stays. ``keep`` holds one bit for each line, in ``zlib`` form, and is null where
    all stay. ``docs`` needs doc_id and text, other columns don't matter. Rows without a doc_id are left
    out; a repeated row counts once. A null or empty text is one blank line, and blank lines stay.
    """
    digests = Scratch(spark, "line-digests").write(line_digests(docs), "digests")
    gone = shared_lines(spark, digests, min_docs)
    lines = F.when(F.col("first"), F.slice("lines", 2, F.size("lines"))).otherwise(F.col("lines")) if keep_first else F.col("lines")
    every = digests.where("digest IS NULL").select("doc_id", F.get("lines", 0).alias("n_lines"), F.lit(None).cast("array<int>").alias("gone"))
    # a document's lists together are no longer than its text has lines
    whole = every.unionByName(gone.select("doc_id", F.lit(0).alias("n_lines"), lines.alias("gone"))).groupBy("doc_id").agg(
        F.max("n_lines").alias("n_lines"), F.flatten(F.collect_list("gone")).alias("gone"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps, dropped = [], []
            for n, gone in zip(batch.column(1).to_pylist(), batch.column(2)):
                keep = np.ones(n, bool)
                keep[gone.values.to_numpy()] = False
                dropped.append(n - int(keep.sum()))
                bitmaps.append(zlib.compress(np.packbits(keep).tobytes(), 1) if dropped[-1] else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(dropped, pa.int64()), pa.array(bitmaps, pa.binary())],
                                             names=["doc_id", "n_lines", "n_dropped", "keep"])

    return whole.select("doc_id", F.col("n_lines").cast("bigint"), "gone").mapInArrow(
        pack, "doc_id bigint, n_lines bigint, n_dropped bigint, keep binary")


def kept_lines(text: bytes | None, keep: bytes | None) -> bytes:
    """A text's lines that its bitmap keeps, joined by line breaks."""
    text = text or b""
    if keep is None:
        return text
    lines = text.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return b"\n".join(lines[i] for i in np.flatnonzero(bits))


def texts_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, lines dropped since ten documents or more have them, and the digest of the rest."""
    docs = read_corpus(spark, tables_dir, "documents")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256(kept_lines(text.as_py(), keep.as_py())).hexdigest()
                       for text, keep in zip(batch.column(3).cast(pa.binary()), batch.column(4))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(digests, pa.string())],
                                             names=["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return (keep_bitmaps(spark, docs).join(docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id")
            .select("doc_id", "n_lines", "n_dropped", "text", "keep")
            .mapInArrow(run, "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string"))
