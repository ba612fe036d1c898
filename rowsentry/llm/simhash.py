"""Near-duplicate documents by SimHash, found with ball hashing.

Two fingerprints that differ in at most d bits have a common neighbour within half of d bits of
each. So every distinct fingerprint emits all its variants within half the distance, and variants
that meet are checked. A fingerprint has 2,081 variants within two bits, so they travel packed (one
row holds the variants of many fingerprints for one bucket), and the space of variants is worked off
in several passes; each pass drops its shuffle files before the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.functions.materialize import Scratch
from rowsentry.llm.common import components, read_corpus

SHINGLE = 4
MAX_BITS = 4
SEED = 42
PASSES = 8
_PART = 1 << 20  # bytes of a text split into words at a time
_ROWS = 1000  # fingerprints whose variants are made at a time


def _word_runs(data: bytes, shingle: int) -> Iterator[list[bytes]]:
    """The words of a text, part by part; each part begins with the last words of the one before."""
    rest, at = [], 0
    while at < len(data):
        end = min(at + _PART, len(data))
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        words = rest + data[at:end].split()
        yield words
        rest, at = words[len(words) - shingle + 1:] if len(words) >= shingle else words, end


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text: bits set in over half of its word shingles' XXH64 values."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    for words in _word_runs((text or "").encode().lower(), shingle):
        line = b" ".join(words)
        begins = [0, *accumulate(len(w) + 1 for w in words)]
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(begins, begins[shingle:])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    if not total and words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint bigint) of every document. Null texts and texts without words get zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def ball(radius: int) -> np.ndarray:
    """All 64-bit masks with at most ``radius`` bits."""
    return np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)], np.uint64)


def _mixed(v: np.ndarray) -> np.ndarray:
    return (v * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)


def close_pairs(spark: SparkSession, prints: DataFrame, max_bits: int, buckets: int, scratch: Scratch,
                passes: int = PASSES) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits`` bits of each other.

    Fingerprints that meet at one variant are linked to the smallest of them, not to each other: a
    crowd of m costs m - 1 links and stays connected. That holds for an even ``max_bits``, where all
    that meet are within it of each other; an odd one is refused.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = ball(max_bits // 2)

    def send(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                every = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
                for at in range(0, len(every), _ROWS):
                    variants = (every[at:at + _ROWS, None] ^ masks).ravel()
                    mixed = _mixed(variants)
                    mine = np.flatnonzero(mixed % np.uint64(passes) == number)
                    bucket = (mixed[mine] // np.uint64(passes) % np.uint64(buckets)).astype(np.uint16 if buckets < 65536 else np.int64)
                    order = np.argsort(bucket, kind="stable")
                    counts = np.bincount(bucket, minlength=buckets)
                    full = np.flatnonzero(counts)
                    ends = np.r_[0, np.cumsum(counts[full])].astype(np.int32)
                    mine = mine[order]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(full.astype(np.int32)), pa.ListArray.from_arrays(ends, pa.array(variants[mine].view(np.int64))),
                         pa.ListArray.from_arrays(ends, pa.array((mine % len(masks)).astype(np.int16)))],
                        names=["bucket", "variant", "mask"])
        return run

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        v = table.column("variant").combine_chunks().flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        ordered = np.sort(v)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        seen = np.zeros(1 << 16, bool)
        seen[twice & np.uint64(0xFFFF)] = True
        at = np.flatnonzero(seen[v & np.uint64(0xFFFF)])
        at = at[np.isin(v[at], twice)]
        mask = table.column("mask").combine_chunks().flatten().to_numpy(zero_copy_only=False)[at]
        v = v[at]
        own = v ^ masks[mask]
        order = np.lexsort((own, v))
        v, own = v[order], own[order]
        head = np.flatnonzero(np.r_[True, v[1:] != v[:-1]]) if len(v) else np.zeros(0, np.int64)
        first = np.repeat(own[head], np.diff(np.r_[head, len(v)]))
        near = (first != own) & (np.bitwise_count(first ^ own) <= max_bits)
        pairs = np.unique(np.stack([first[near], own[near]], 1), axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    found = []
    for number in range(passes):
        sent = prints.select("fingerprint").mapInArrow(send(number), "bucket int, variant array<bigint>, mask array<smallint>")
        found.append(scratch.write(sent.groupBy("bucket").applyInArrow(meet, "a bigint, b bigint"), f"pairs-{number}"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint bigint, component_id) of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is
    the smallest doc_id that links lead to. ``docs`` needs doc_id (unique, not null) and text.
    """
    scratch = Scratch(spark, "simhash")
    own = scratch.write(fingerprints(docs, shingle), "fingerprints")
    distinct = scratch.write(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    count = distinct.count()
    # about 1.5 million variants meet in a bucket
    buckets = max(32, count * len(ball(max_bits // 2)) // PASSES // 1_500_000)
    links = close_pairs(spark, distinct.repartition(max(8, count // 5000)), max_bits, buckets, scratch)
    groups = components(spark, links, scratch).withColumnsRenamed({"id": "fingerprint", "component_id": "group"})
    grouped = distinct.join(groups, "fingerprint")
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    moved = grouped.join(least, "group").select("fingerprint", "component_id").unionByName(
        distinct.join(groups, "fingerprint", "left_anti").select("fingerprint", F.col("first").alias("component_id")))
    return own.join(moved, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the first document of its group of near duplicates."""
    found = near_duplicates(spark, read_corpus(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are near duplicates of one with a smaller id."""
    kept = near_duplicates(spark, docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
