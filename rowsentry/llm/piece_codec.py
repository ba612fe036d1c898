"""Encoding texts into SentencePiece tokens, and back, by the best-scoring segmentation.

The vocabulary is a double-array trie. All distinct words of a batch are segmented together: one
sweep follows the trie from every position at once, a second one keeps the best score for every
position. Words can be treated alone because no piece has a white-space marker after another
character.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.llm.common import read_corpus

MARK = "▁"
MODEL = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0  # below the lowest score of any piece
_TEXTS = 250  # texts encoded at a time
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_KNOWN_MB = 48  # what a task's remembered words may take before it starts anew
_WORD_BYTES = 250  # for a word of a few characters with its entries


def _flat(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class Trie:
    """A double-array trie: the child of state s by byte c is base[s] + c if owner of that cell is s."""

    def __init__(self, words: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        value = [-1]
        for word, number in words.items():
            node = 0
            for c in word:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    value.append(-1)
                node = children[node][c]
            value[node] = number
        self.base, self.owner, self.value = (np.full(2 * len(children) + 1024, x, np.int32) for x in (0, -1, -1))
        free = np.ones(len(self.base), bool)
        free[:257] = False
        lowest, open_ = 257, [(0, 0)]
        while open_:
            node, cell = open_.pop()
            self.value[cell] = value[node]
            if not children[node]:
                continue
            keys = np.fromiter(children[node], np.int64)
            while not free[lowest]:
                lowest += 1
            base = self._room(free, lowest, keys)
            self.base[cell] = base
            free[base + keys] = False
            self.owner[base + keys] = cell
            open_ += [(child, base + c) for c, child in children[node].items()]

    @staticmethod
    def _room(free: np.ndarray, lowest: int, keys: np.ndarray) -> int:
        """The first base at which the cells of all keys are free."""
        if len(keys) == 1:
            return int(lowest - keys[0])
        begin, width = lowest, 256
        while True:
            bases = np.flatnonzero(free[begin:min(begin + width, len(free) - 256)]) + begin - keys[0]
            fits = free[bases[:, None] + keys].all(1)
            if fits.any():
                return int(bases[np.argmax(fits)])
            begin, width = begin + width, 2 * width


@dataclass
class Pieces:
    """A vocabulary: pieces with log scores, and the ids of the 256 bytes where it has them."""

    pieces: list[str]
    scores: np.ndarray   # float32
    normal: np.ndarray   # whether a piece may match text (not a byte, control or unknown piece)
    byte_ids: np.ndarray  # -1 where the vocabulary has no such byte
    unknown: int

    @staticmethod
    def read(path: str) -> Pieces:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        byte_ids = np.full(256, -1, np.int32)
        for i in ids:
            if model.is_byte(i):
                byte_ids[int(pieces[i][3:5], 16)] = i
        normal = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
        return Pieces(pieces, np.array([model.get_score(i) for i in ids], np.float32), np.array(normal), byte_ids, model.unk_id())


class Codec:
    def __init__(self, vocabulary: Pieces):
        if any(MARK in p.lstrip(MARK) for p, n in zip(vocabulary.pieces, vocabulary.normal) if n):
            raise ValueError("a piece has a white-space marker after another character")
        self.vocabulary = vocabulary
        self.trie = Trie({p.encode(): i for i, (p, n) in enumerate(zip(vocabulary.pieces, vocabulary.normal)) if n})
        self.unknown_score = float(vocabulary.scores[vocabulary.normal].min()) - UNKNOWN_PENALTY
        self.scores = vocabulary.scores.astype(np.float64)  # single precision loses small scores beside large ones
        text = [b"" if not n else p.replace(MARK, " ").encode() for p, n in zip(vocabulary.pieces, vocabulary.normal)]
        text[vocabulary.unknown] = " ⁇ ".encode()
        for byte, i in enumerate(vocabulary.byte_ids):
            if i >= 0:
                text[i] = bytes([byte])
        self.sizes = np.array([len(t) for t in text], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(text), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.remembered = 0
        self.tokens, self.first, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, one word after another, and how many each has."""
        trie, raw = self.trie, [w.encode() for w in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        sizes = np.array([len(r) for r in raw], np.int64)
        ends = np.cumsum(sizes)
        limit = np.repeat(ends, sizes)
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.r_[leads, len(data)])
        at, state, begin, depth, found = leads, np.zeros(len(leads), np.int32), leads, 0, []
        while len(at):
            cell = trie.base[state] + data[at + depth]
            good = trie.owner[cell] == state
            at, state = at[good], cell[good]
            depth += 1
            hit = trie.value[state] >= 0
            found.append((at[hit], at[hit] + depth, trie.value[state[hit]]))
            more = at + depth < limit[at]
            at, state = at[more], state[more]
        begin, end, piece = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        score = self.scores[piece]
        single = np.zeros(len(data) + 1, bool)
        lead_width = np.zeros(len(data) + 1, np.int64)
        lead_width[leads] = width
        single[begin[end - begin == lead_width[begin]]] = True
        lost = leads[~single[leads]]
        begin, end = np.r_[begin, lost], np.r_[end, lost + lead_width[lost]]
        piece, score = np.r_[piece, np.full(len(lost), -1)], np.r_[score, np.full(len(lost), self.unknown_score)]
        # best score of every position; all words advance together, by their position in the word
        word_start = np.repeat(ends - sizes, sizes)
        order = np.argsort(begin - word_start[begin], kind="stable")
        begin, end, piece, score = begin[order], end[order], piece[order], score[order]
        # positions are shifted by the number of the word, so that a word's end is not the next one's start
        word = np.repeat(np.arange(len(words)), sizes)[begin]
        a, b = begin + word, end + word
        best = np.full(len(data) + len(words) + 1, -np.inf)
        best[ends - sizes + np.arange(len(words))] = 0
        back = np.zeros(len(best), np.int64)
        turns = np.flatnonzero(np.r_[True, np.diff(begin - word_start[begin]) != 0, True]) if len(begin) else []
        for lo, hi in zip(turns[:-1], turns[1:]):
            value = best[a[lo:hi]] + score[lo:hi]
            better = np.flatnonzero(value > best[b[lo:hi]])
            best[b[lo + better]] = value[better]
            back[b[lo + better]] = lo + better
        # walk back from the ends
        spot, own, steps = ends + np.arange(len(words)), np.arange(len(words)), []
        zero = ends - sizes + np.arange(len(words))
        while len(own):
            edge = back[spot]
            steps.append((own, edge))
            spot = a[edge]
            more = spot > zero[own]
            spot, own = spot[more], own[more]
        own, edge = (np.concatenate(x) for x in zip(*steps)) if steps else (np.zeros(0, np.int64),) * 2
        order = np.lexsort((begin[edge], own))
        own, edge = own[order], edge[order]
        piece, size = piece[edge], np.ones(len(edge), np.int64)
        lost = piece < 0
        if lost.any():  # unknown characters turn into their bytes
            size[lost] = (end - begin)[edge[lost]]
            spread = np.repeat(lost, size)
            tokens = np.repeat(piece, size)
            raw_ids = self.vocabulary.byte_ids[data[_flat(begin[edge[lost]], size[lost])]]
            tokens[spread] = np.where(raw_ids < 0, self.vocabulary.unknown, raw_ids)
            piece = tokens
        return piece.astype(np.int32), np.bincount(np.repeat(own, size), minlength=len(words))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, one text after another, and how many each has."""
        split = [_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if self.remembered > _KNOWN_MB << 20:
            self.forget()
        new = list({w for words in split for w in words if w not in self.known})
        if new:
            tokens, count = self.segment(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.remembered += sum(map(len, new)) * 4 + _WORD_BYTES * len(new)
            self.first = np.r_[self.first, len(self.tokens) + np.cumsum(count) - count]
            self.tokens, self.count = np.r_[self.tokens, tokens], np.r_[self.count, count]
        known = self.known
        words = np.array([known[w] for part in split for w in part], np.int64)
        per_word = self.count[words]
        total = np.r_[0, np.cumsum(per_word)]
        edges = np.r_[0, np.cumsum([len(s) for s in split])].astype(np.int64)
        return self.tokens[_flat(self.first[words], per_word)], np.diff(total[edges])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a token sequence; the leading marker, which encoding adds, goes."""
        text = self.bytes[_flat(self.starts[ids], self.sizes[ids])].tobytes().decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """(doc_id, text, tokens array<int>). A null text has null tokens, an empty one none."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                part = batch.slice(row, 1000)
                texts = part.column(1).to_pylist()
                tokens, count = codec.encode(texts)
                ends = np.r_[0, np.cumsum(count)].astype(np.int32)
                null = pa.array(np.array([t is None for t in texts]))
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens, pa.int32()), mask=null)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], names=["doc_id", "text", "tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, text string, tokens array<int>")


def decode(encoded: DataFrame, codec: Codec) -> DataFrame:
    """``encoded`` (doc_id, text, tokens) with ``decoded``, the text that the tokens stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            texts = [None if not t.is_valid else codec.decode(t.values.to_numpy(zero_copy_only=False)) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "text", "tokens", "decoded"])

    return encoded.select("doc_id", "text", "tokens").mapInArrow(run, "doc_id bigint, text string, tokens array<int>, decoded string")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens, and whether they decode to its text."""
    return tokenized(read_corpus(spark, tables_dir, "documents"), tokenizer_dir)


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, tokens, n_tokens, exact) of ``docs``; ``exact`` tells whether decoding gives the text back.

    A task encodes and decodes a text in one go, so it needs one codec and hands no text on. A null text has
    null tokens and is exact.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        Codec(Pieces.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            for row in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(row, _TEXTS)
                texts = part.column(1).to_pylist()
                tokens, count = codec.encode(texts)
                ends = np.r_[0, np.cumsum(count)].astype(np.int32)
                null = np.array([t is None for t in texts])
                exact = [t is None or codec.decode(tokens[a:b]) == t for t, a, b in zip(texts, ends, ends[1:])]
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens, pa.int32()), mask=pa.array(null))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(count.astype(np.int32), mask=null), pa.array(exact)],
                                                 names=["doc_id", "tokens", "n_tokens", "exact"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, tokens array<int>, n_tokens int, exact boolean")
