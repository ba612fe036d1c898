"""Phrases whose words stand together more often than apart, from an index of word ids for each shard.

Texts are cut into shards of one language, and every shard gets an FM-index over its word ids: rows sorted
by the words that follow, and for each row the row one word further. An interval of rows is a phrase, its
length the phrase's count; taking the word before it gives the interval of the longer phrase. Shards first
agree on the words and pairs that are frequent over all of them (as packed hashes, not text), and then
extend only these.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsentry.functions.materialize import Scratch
from rowsentry.llm.common import read_corpus
from rowsentry.operators.topk import top_k_per_group

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
COVERED = 80          # a phrase goes if a longer one covers this percentage of it
SHARD_WORDS = 300_000
_BUCKET_KEYS = 500_000
_BREAKS = bytes.maketrans(b".,;:!?\v\f\r", b"\n" * 9)
_BREAK = b"."         # stands for all breaks: no word has this character
_SHARD = "shard string, lang string, words bigint, vocabulary array<string>, starts binary, following binary"


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, with ``_BREAK`` wherever a phrase can't go on."""
    return text.lower().translate(_BREAKS).replace(b"\n", b" . ").split()


class ShardIndex:
    """An FM-index over word ids for phrases of up to four words; id 0 is a break.

    Row j stands for a place in the text. Rows are sorted by the four words from there on. ``starts``
    tells where the rows of each word begin, ``following`` has for each row that of the next place.
    """

    def __init__(self, starts: np.ndarray, following: np.ndarray):
        self.starts, self.following = starts, following
        self.word = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))

    @staticmethod
    def build(ids: np.ndarray) -> ShardIndex:
        """``ids`` must end with a break: the place after the last one is the first."""
        n = len(ids)

        def ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            order = np.argsort(values, kind="stable")
            ordered = values[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
            return rank, order

        wide = ids.astype(np.int64)
        pair, _ = ranks(wide * (wide.max() + 1) + np.roll(wide, -1))
        _, order = ranks(pair * (pair.max() + 1) + np.roll(pair, -2))
        row = np.empty(n, np.int32)
        row[order] = np.arange(n)
        return ShardIndex(np.r_[0, np.cumsum(np.bincount(ids))], row[(order + 1) % n])

    def single_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(interval of each row, or -1; first rows; counts) of the words."""
        return self._intervals(self.word > 0, self.starts[1:-1])

    def extend(self, inside: np.ndarray, allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The phrases one word longer than those of ``inside``, by the word before them.

        The rows of a word are in the order of the rows that follow them, so those that lead into one
        interval stand together. ``allowed`` may exclude rows.
        """
        right = inside[self.following]
        ok = (right >= 0) & (self.word > 0)
        if allowed is not None:
            ok &= allowed
        change = np.r_[True, (self.word[1:] != self.word[:-1]) | (right[1:] != right[:-1])]
        return self._intervals(ok, np.flatnonzero(change & ok))

    def _intervals(self, ok: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        opens = np.zeros(len(ok), np.int32)
        opens[begins] = 1
        inside = np.where(ok, np.cumsum(opens, dtype=np.int32) - 1, -1)
        return inside, begins, np.bincount(inside[ok], minlength=len(begins))

    def words_from(self, rows: np.ndarray, size: int) -> list[np.ndarray]:
        """The ``size`` words that stand from each row on."""
        found = []
        for _ in range(size):
            found.append(self.word[rows])
            rows = self.following[rows]
        return found


def build_shards(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """One row for each shard: its language, its number of words, its vocabulary and its index.

    A text is never cut, so a shard has ``shard_words`` words and the rest of its last text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = count()

        def shard(lang: str) -> pa.RecordBatch:
            ids, number = texts.pop(lang)
            index = ShardIndex.build(np.concatenate([*ids, np.zeros(1, np.int32)]))
            name = f"{TaskContext.get().partitionId()}-{next(made)}"
            return pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([lang]), pa.array([int(index.starts[-1] - index.starts[1])]),
                 pa.array([[w.decode() for w in number]], pa.list_(pa.string())),
                 pa.array([index.starts.astype(np.int64).tobytes()]), pa.array([index.following.tobytes()])],
                names=["shard", "lang", "words", "vocabulary", "starts", "following"])

        def empty() -> tuple[list, dict]:
            number: dict[bytes, int] = defaultdict(count().__next__)
            number[_BREAK]  # id 0
            return [], number

        texts, size = defaultdict(empty), defaultdict(int)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                words, (ids, number) = words_of(text.as_py()), texts[lang]
                ids += [np.fromiter(map(number.__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)]
                size[lang] += len(words) + 1
                if size[lang] >= shard_words:
                    yield shard(lang)
                    size[lang] = 0
        for lang in list(texts):
            yield shard(lang)

    return (docs.where("text != ''").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
            .mapInArrow(run, _SHARD))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Shard:
    """A shard as stored, with its words and pairs of words in the order of their hashes."""

    def __init__(self, row: dict):
        self.lang, self.vocabulary = row["lang"], pa.array(row["vocabulary"], pa.string())
        self.index = ShardIndex(np.frombuffer(row["starts"], np.int64), np.frombuffer(row["following"], np.int32))
        self.words = self.index.single_words()
        self.pairs = self.index.extend(self.words[0])
        seed = xxhash.xxh32_intdigest(self.lang)
        hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in row["vocabulary"]], np.uint64)
        left, right = self.index.words_from(self.pairs[1], 2)
        keys = np.r_[hashes[1:], _mixed(hashes[left], hashes[right])]
        self.order = np.argsort(keys)
        self.keys, self.counts = keys[self.order], np.r_[self.words[2], self.pairs[2]][self.order]

    def phrases(self, frequent: np.ndarray, max_words: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """(phrases, counts) of each length: frequent words and pairs, and what consists of such pairs."""
        by_place = np.empty(len(frequent), bool)
        by_place[self.order] = frequent
        n = len(self.words[1])
        inside, begins, counts = self.pairs
        allowed = np.zeros(len(inside), bool)
        allowed[inside >= 0] = by_place[n:][inside[inside >= 0]]
        yield self._text(self.words[1][by_place[:n]], 1), self.words[2][by_place[:n]]
        yield self._text(begins[by_place[n:]], 2), counts[by_place[n:]]
        inside = np.where(allowed, inside, -1)
        for size in range(3, max_words + 1):
            inside, begins, counts = self.index.extend(inside, allowed)
            yield self._text(begins, size), counts

    def _text(self, rows: np.ndarray, size: int) -> pa.Array:
        parts = [self.vocabulary.take(pa.array(w)) for w in self.index.words_from(rows, size)]
        return pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]


def phrase_counts(spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                  shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, count) of all phrases up to ``max_words`` words that occur ``min_count`` times, and (lang, n).

    ``n`` counts all words of a language. ``max_words`` may be two to four.
    """
    if not 2 <= max_words <= MAX_WORDS:
        raise ValueError("max_words must be 2, 3 or 4")
    scratch = Scratch(spark, "collocations")
    shards = scratch.write(build_shards(docs, shard_words), "shards", long_rows=True)
    total = shards.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    bits = max(5, (total // _BUCKET_KEYS).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            shard = Shard(row)
            ends = np.searchsorted(shard.keys >> np.uint64(64 - bits), np.arange(1 << bits), "right").astype(np.int32)
            buckets = np.flatnonzero(np.diff(np.r_[0, ends]))
            edges = pa.array(np.r_[0, ends[buckets]].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets.astype(np.int32)), pa.array([row["shard"]] * len(buckets)),
                 pa.ListArray.from_arrays(edges, pa.array(shard.keys.view(np.int64))),
                 pa.ListArray.from_arrays(edges, pa.array(shard.counts.astype(np.int32)))], names=["bucket", "shard", "keys", "counts"])

    def agree(table: pa.Table) -> pa.Table:
        keys = table.column("keys").combine_chunks()
        flat, sizes = keys.flatten().to_numpy(), pc.list_value_length(keys).to_numpy()
        counts = table.column("counts").combine_chunks().flatten().to_numpy()
        order = np.argsort(flat)
        begins = np.flatnonzero(np.r_[True, np.diff(flat[order]) != 0])
        enough = np.add.reduceat(counts[order].astype(np.int64), begins) >= min_count
        frequent = np.empty(len(flat), bool)
        frequent[order] = np.repeat(enough, np.diff(np.r_[begins, len(flat)]))
        replies = [np.packbits(part).tobytes() for part in np.split(frequent, np.cumsum(sizes)[:-1])]
        return pa.table({"bucket": table.column("bucket"), "shard": table.column("shard"), "size": pa.array(sizes.astype(np.int32)), "frequent": replies})

    def longer(shard_row: pa.Table, replies: pa.Table) -> pa.Table:
        shard = Shard(shard_row.to_pylist()[0])
        parts = [np.unpackbits(np.frombuffer(r["frequent"], np.uint8), count=r["size"])
                 for r in sorted(replies.to_pylist(), key=lambda r: r["bucket"])]
        found = list(shard.phrases(np.concatenate([*parts, np.zeros(0, np.uint8)]).astype(bool), max_words))
        text, counts = pa.concat_arrays([t for t, _ in found]), np.concatenate([c for _, c in found])
        return pa.table({"lang": [shard.lang] * len(text), "phrase": text, "count": pa.array(counts.astype(np.int64))})

    sent = shards.mapInArrow(send, "bucket int, shard string, keys array<bigint>, counts array<int>")
    replies = scratch.write(sent.groupBy("bucket").applyInArrow(agree, "bucket int, shard string, size int, frequent binary"), "replies")
    local = shards.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(longer, "lang string, phrase string, count bigint")
    counted = local.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
    return scratch.write(counted, "phrases"), shards.groupBy("lang").agg(F.sum("words").alias("n"))


def collocations(spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 top: int = TOP, covered: int = COVERED, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``a`` counts a phrase. Cut after its first words, the parts occur ``l`` and ``r`` times, and the score is
    2,000,000 a / (l + r), rounded down, at the cut where it is lowest (the first of several). A phrase of
    which a longer one covers ``covered`` percent is left out. Texts without a language count as ``und``;
    null and empty ones have no words. Repeated rows count each time. ``docs`` needs text and lang.
    """
    counted, words = phrase_counts(spark, docs, min_count, max_words, shard_words)
    phrases = counted.withColumn("size", F.size(F.split("phrase", " "))).where("size > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "count", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    part = counted.select("lang", "phrase", "count")
    scored = (cuts.join(part.withColumnsRenamed({"phrase": "left", "count": "l"}), ["lang", "left"])
              .join(part.withColumnsRenamed({"phrase": "right", "count": "r"}), ["lang", "right"])
              .withColumn("score", F.expr("(2000000 * CAST(count AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + r)"))
              .groupBy("lang", "phrase").agg(F.first("count").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # what covers a phrase from further away covers the phrases between them as well
    inner = phrases.where("size > 2").select("lang", "count", F.expr(
        "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))) AS phrase"))
    longest = inner.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    left = (scored.join(longest, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20,0)") < covered * F.col("a").cast("decimal(20,0)")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", (-F.col("cut.score")).alias("_score"), (-F.col("a")).alias("_a")))
    order = [F.col("_score"), F.col("_a"), F.col("phrase")]
    best = top_k_per_group(left, ["lang"], order, top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return best.join(F.broadcast(words), "lang").select(  # one row for each language
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of up to four words that hold together best in each language of the documents."""
    return collocations(spark, read_corpus(spark, tables_dir, "documents"))
