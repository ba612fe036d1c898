"""Language identification by a small convolutional network over bytes.

Filters of several widths run over fixed-length windows of a text; each filter's largest response in
a window feeds a softmax over the languages. The network is trained in numpy on a bounded sample of
labelled windows. Applying it costs a few table look-ups a byte, since a filter's response is a sum of
one learned number for each byte under it, and two bytes are looked up together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.functions.ids import hash_sample
from rowsentry.llm.common import read_corpus

WINDOW = 512
WIDTHS = (2, 4)
FILTERS = 12  # of each width
SAMPLE_TEXTS = 3000  # labelled texts to learn from, about; one window of each
SAMPLE_CHARS = 50_000  # longer texts are not learned from, which bounds the sample
UNDETERMINED = "und"
_BATCH = 256  # windows evaluated at a time


@dataclass
class Network:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    bias: np.ndarray
    output: np.ndarray         # (pooled responses, languages)
    output_bias: np.ndarray

    def pair_tables(self) -> list[list[np.ndarray]]:
        """For each width and each two bytes under a filter: the response to every pair of bytes."""
        return [[(f[i][:, None] + f[i + 1][None, :]).reshape(65536, -1).astype(np.float32) for i in range(0, len(f), 2)]
                for f in self.filters]

    def log_odds(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Unnormalised log probabilities of windows (n, WINDOW) of bytes."""
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        pooled = []
        for parts in tables:
            length = pairs.shape[1] - 2 * (len(parts) - 1)
            response = parts[0].take(pairs[:, :length], 0)
            for i, table in enumerate(parts[1:], 1):
                response += table.take(pairs[:, 2 * i:2 * i + length], 0)
            pooled.append(response.max(1))
        return np.maximum(np.concatenate(pooled, 1) + self.bias, 0) @ self.output + self.output_bias


def windows_of(text: str | None) -> np.ndarray:
    """A text's bytes, lower case, in windows; the last one is filled up from the text's beginning."""
    data = np.frombuffer((text or "").lower().encode(), np.uint8)
    if not len(data):
        return np.zeros((0, WINDOW), np.uint8)
    return np.resize(data, (-(-len(data) // WINDOW), WINDOW))


def train(texts: list[str], languages: list[str], epochs: int = 12, seed: int = 1) -> Network:
    """A network from labelled texts, of each of which one window is used."""
    names = sorted(set(languages))
    r = np.random.default_rng(seed)
    parts = [windows_of(t) for t in texts]
    x = np.stack([p[r.integers(len(p))] for p in parts]).astype(np.int64)
    y = np.array([names.index(name) for name in languages])
    pooled = FILTERS * len(WIDTHS)
    weights = [r.normal(0, 0.3, (w, 256, FILTERS)) for w in WIDTHS] + [
        np.zeros(pooled), r.normal(0, 0.3, (pooled, len(names))), np.zeros(len(names))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    turn = 0
    for _ in range(epochs):
        order = r.permutation(len(x))
        for at in range(0, len(x), 64):
            rows = order[at:at + 64]
            own, turn = x[rows], turn + 1
            tops, where = [], []
            for f in weights[:len(WIDTHS)]:
                length = WINDOW - len(f) + 1
                response = sum(f[i][own[:, i:i + length]] for i in range(len(f)))
                where.append(response.argmax(1))
                tops.append(np.take_along_axis(response, where[-1][:, None], 1)[:, 0])
            bias, output, output_bias = weights[len(WIDTHS):]
            hidden = np.maximum(np.concatenate(tops, 1) + bias, 0)
            odds = hidden @ output + output_bias
            p = np.exp(odds - odds.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            p /= len(rows)
            back = (p @ output.T) * (hidden > 0)
            gradients = []
            for k, f in enumerate(weights[:len(WIDTHS)]):
                g = np.zeros_like(f)
                for i in range(len(f)):
                    byte = np.take_along_axis(own, where[k] + i, 1)
                    np.add.at(g[i], (byte, np.arange(FILTERS)), back[:, k * FILTERS:(k + 1) * FILTERS])
                gradients.append(g)
            gradients += [back.sum(0), hidden.T @ p, p.sum(0)]
            for w, g, (m, v) in zip(weights, gradients, moments):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.02 * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.999 ** turn)) + 1e-8)
    return Network(names, weights[:len(WIDTHS)], *weights[len(WIDTHS):])


def languages(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language of every whole text and its probability.

    The windows' log probabilities are averaged. A text that is null or has no letter is ``und``, with
    score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.pair_tables()
        for batch in batches:
            names, scores = [], []
            for row in range(0, batch.num_rows, 200):
                texts = batch.column(1).slice(row, 200).to_pylist()
                parts = [windows_of(t if t and any(map(str.isalpha, t)) else None) for t in texts]
                every = np.concatenate(parts)
                odds = np.concatenate([network.log_odds(every[i:i + _BATCH], tables) for i in range(0, len(every), _BATCH)]
                                      or [np.zeros((0, len(network.languages)))])
                sums = np.r_[np.zeros((1, odds.shape[1])), np.cumsum(odds, 0)]
                ends = np.cumsum([len(p) for p in parts])
                count = np.array([len(p) for p in parts])
                mean = (sums[ends] - sums[ends - count]) / np.maximum(count, 1)[:, None]
                p = np.exp(mean - mean.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                best = p.argmax(1)
                names += [network.languages[b] if n else UNDETERMINED for b, n in zip(best, count)]
                scores += np.where(count > 0, p.max(1), 0.0).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: str) -> Column:
    """Whether a document belongs to the third that nothing is learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def learned(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Network | None:
    """A network from a fixed sample of the documents with a language and a letter, none of them held out."""
    own = hash_sample(docs.where(F.col("lang").isNotNull() & ~held_out("doc_id")), ["doc_id"], sample_texts)
    known = own.where(F.col("text").rlike(r"\p{L}") & (F.length("text") <= SAMPLE_CHARS))
    sample = known.select("doc_id", "text", "lang").orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()
    return train(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return predicted(docs).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def predicted(docs: DataFrame) -> DataFrame:
    """``languages`` by a network learned from the documents themselves; all ``und`` if none has a language."""
    network = learned(docs)
    if network is None:
        return docs.select(F.col("doc_id").cast("bigint"), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return languages(docs, network)


def with_known_language(docs: DataFrame, least: float = 0.4) -> DataFrame:
    """``docs`` without those that are in no language the network knows: ``und``, or a score below ``least``."""
    kept = predicted(docs).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
