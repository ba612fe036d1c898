"""How many tokens each section of a document accounts for, from one encoding of the whole document."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsentry.llm.common import read_corpus

# How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
_PART = 1 << 20
_CUT = re.compile(r"(?<=\S) (?=\S)")  # the pattern never joins what such a space separates


class Encoder:
    """A byte-level BPE vocabulary that also knows how many bytes each token covers."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def token_ends(self, text: str) -> np.ndarray:
        """Where each token of the text ends, in bytes."""
        ids, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + _PART) if len(text) - at > _PART else None
            end = cut.start() if cut else len(text)
            ids.append(np.asarray(self.encoding.encode_ordinary(text[at:end]), np.int64))
            at = end
        return np.cumsum(self.sizes[np.concatenate(ids)]) if ids else np.zeros(0, np.int64)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens of each section. A token across a border counts where most of its bytes lie, at a tie in the first."""
    begins = np.r_[0, token_ends[:-1]]
    first = np.searchsorted(section_ends, begins, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    owner = first.copy()
    for i in np.flatnonzero(last > first):
        edges = np.r_[begins[i], section_ends[first[i]:last[i]], token_ends[i]]
        owner[i] += int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(section_ends))


def section_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, section, begin, end, n_tokens) for each line of each text.

    Sections are numbered from 0 and cover the whole text (a line break belongs to the line before
    it), so their tokens add up to those of the document. ``begin`` and ``end`` count characters. A
    null or empty text has no section.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            ids, out = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                lines = re.findall(r"[^\n]*\n|[^\n]+", text)
                if not lines:
                    continue
                chars = np.cumsum([len(x) for x in lines])
                ends = chars if text.isascii() else np.cumsum([len(x.encode()) for x in lines])
                ids.append(np.full(len(lines), doc_id))
                out.append(np.stack([np.arange(len(lines)), np.r_[0, chars[:-1]], chars, attribute(encoder.token_ends(text), ends)]))
            columns = [np.concatenate(ids), *np.concatenate(out, 1)] if ids else [np.zeros(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns],
                                             names=["doc_id", "section", "begin", "end", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, section bigint, begin bigint, end bigint, n_tokens bigint")


def tokens_by_line(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    return section_tokens(read_corpus(spark, tables_dir, "documents"), ranks)
