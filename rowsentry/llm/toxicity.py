"""Toxicity scores from a weighted lexicon that is matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and digits or signs that
stand for letters become plain letters. Entries match from the start of a word. The lexicon and its
exceptions (words, or pairs of words, that match an entry but stand in clean texts) are learned from
labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.functions.ids import hash_sample
from rowsentry.llm.common import read_corpus

SAMPLE_ROWS = 8_000  # labelled texts that the lexicon is learned from, at most
SAMPLE_CHARS = 50_000  # longer texts are not learned from
THRESHOLD = 0.3
_PREFIXES = range(3, 11)
_MIN_TOXIC, _MIN_WEIGHT = 4, 2.5

# Cyrillic and Greek letters that look like Latin ones, and the letters they look like.
LOOK_ALIKES = str.maketrans("авеѕіјкмнорсԁԛтухһԝαεικνορτυχ", "abesijkmhopcdqtyxhwaeiknoptux")
# Digits and signs that stand for letters inside words, digits also at their end, and those letters.
SUBSTITUTES = str.maketrans("0134578@$!", "oieastbasi")
_FOREIGN = re.compile("[\u0370-\u052f]")
_INSIDE = re.compile(r"[0134578@$!]+(?=[^\W\d_])|(?<=[^\W\d_])[013457]+(?!\w)")
_ODD_SIGNS = re.compile(r"[^\w\x00-\x7f]+")
_BLANKS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def fold(text: str | None) -> str:
    """The folded text, in which everything but letters is blank, between two blanks."""
    text = (text or "").lower()
    if _FOREIGN.search(text):
        text = text.translate(LOOK_ALIKES)
    text = _INSIDE.sub(lambda m: m[0].translate(SUBSTITUTES), text)
    if not text.isascii():
        text = _ODD_SIGNS.sub(" ", text)
    return f" {text.encode().translate(_BLANKS).decode()} "


@dataclass
class Lexicon:
    """Entries and exceptions with weights, and the coefficients that turn a rate into a score."""

    entries: dict[str, float]  # beginnings of words, each after a blank
    exceptions: set[str]       # words or phrases between blanks; matches inside them don't count
    slope: float = 1.0
    shift: float = 0.0

    def automaton(self):
        import ahocorasick
        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        if len(found):
            found.make_automaton()
        return found

    def rate(self, folded: str, automaton) -> float:
        """The weight of all matches, one for a word, over the square root of the text's length."""
        best, excused = {}, []
        for end, (size, weight) in automaton.iter(folded) if len(automaton) else ():
            begin = end + 1 - size
            if weight:
                best[begin] = max(weight, best.get(begin, 0.0))
            else:
                excused.append((begin, end))
        excused.sort(reverse=True)
        total, covered = 0.0, 0  # exceptions that have begun reach up to ``covered``
        for begin in sorted(best):
            while excused and excused[-1][0] <= begin:
                covered = max(covered, excused.pop()[1])
            total += best[begin] if begin >= covered else 0.0
        return total / (len(folded) / 6) ** 0.5

    def score(self, rate: float | np.ndarray) -> float | np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log1p(rate) + self.shift)))


def learn(texts: list[str | None], labels: list[int]) -> Lexicon:
    """A lexicon from labelled texts. Without toxic or clean ones, every score is the share of toxic ones."""
    folded = [fold(t) for t in texts]
    toxic = np.array(labels, bool)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not toxic.any() or toxic.all():
        return Lexicon({}, set(), 0.0, float(np.log(share / (1 - share))))
    seen = (Counter(), Counter())
    for own in (True, False):  # clean texts are only asked for what several toxic ones have
        often = {e[1:] for e, n in seen[1].items() if n >= _MIN_TOXIC}
        starts = {e.strip()[:_PREFIXES[0]] for e in often}
        for text in (t for t, label in zip(folded, toxic) if label == own):
            words = {w for w in text.split() if own or w[:_PREFIXES[0]] in starts}
            seen[own].update({f" {w[:n]}" for w in words for n in _PREFIXES if n <= len(w) and (own or w[:n] in often)})
            seen[own].update(f" {w} " for w in words)
    clean_total, toxic_total = (~toxic).sum(), toxic.sum()

    def weight(entry: str) -> float:
        return float(np.log((seen[1][entry] + 0.5) / (toxic_total + 1)) - np.log((seen[0][entry] + 0.5) / (clean_total + 1)))

    entries: dict[str, float] = {}
    for entry in sorted((e for e, n in seen[1].items() if n >= _MIN_TOXIC), key=lambda e: (len(e), e)):
        own = weight(entry)
        shorter = max((entries.get(entry[:n], 0.0) for n in range(2, len(entry))), default=0.0)
        if own >= _MIN_WEIGHT and own > shorter + 1:
            entries[entry] = own
    matched = {w[1:-1] for own in seen for w in own if w.endswith(" ") and any(w[:k] in entries for k in range(2, len(w)))}
    for text, label in zip(folded, toxic):
        words = text.split()
        seen[int(label)].update({f" {a} {b} " for a, b in zip(words, words[1:]) if a in matched or b in matched})
    exceptions = {w for w, n in seen[0].items() if w.endswith(" ") and n >= 3 and weight(w) < 0
                  and any(word in matched for word in w.split())}
    lexicon = Lexicon(entries, exceptions)
    automaton = lexicon.automaton()
    x = np.log1p([lexicon.rate(t, automaton) for t in folded])
    a = b = 0.0
    for _ in range(50):  # logistic regression by Newton's method, slightly damped
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w, e = p * (1 - p) + 1e-6, toxic - p
        gradient = np.array([(e * x).sum() - 0.01 * a, e.sum()])
        hessian = np.array([[(w * x * x).sum() + 0.01, (w * x).sum()], [(w * x).sum(), w.sum()]])
        step = np.clip(np.linalg.solve(hessian, gradient), -3, 3)
        a, b = a + step[0], b + step[1]
    lexicon.slope, lexicon.shift = float(a), float(b)
    return lexicon


def scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score double) of every document; null and empty texts have the score of no match."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            rates = np.array([lexicon.rate(fold(t.as_py()), automaton) for t in batch.column(1)], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lexicon.score(rates), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")


def held_out(doc_id: str, folds: int, number: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == number


def document_toxicity(spark: SparkSession, tables_dir: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Every document's toxicity, by a lexicon learned from three quarters of the labelled documents."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    labels = hash_sample(read_corpus(spark, tables_dir, "labels").where(F.col("toxic").isNotNull() & ~held_out("doc_id", 4, 2))
                         .select("doc_id", "toxic").distinct(), ["doc_id"], sample_rows)
    sample = docs.where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(labels), "doc_id").toPandas()
    sample = sample.sort_values("doc_id")
    lexicon = learn(sample["text"].tolist(), sample["toxic"].tolist())
    return scores(docs, lexicon).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
