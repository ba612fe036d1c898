"""Tokens: segmentation against the sentencepiece library, and token counts by section."""

import math
import os
import random
import struct

import numpy as np

from rowsentry.llm import piece_codec as P
from rowsentry.llm import token_attribution as A

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# made up for the test: runs of blanks, unknown characters, line ends
TEXTS = ["Hello world", "", " leading and  double   blanks ", "tab\there\nnew line\r\n", "naïve café 東京 🙂 ☃ ͸x", "a" * 300,
         "the internationalization of unbelievable things", "         nine", " ", "\n\n", "x▁y"]


def log_score(rank):
    return -math.log(2 - rank)


def as_unigram(path):
    """The model file as a unigram model with scores like log probabilities, which the library adds up safely.

    The scores given are ranks of merges. They reach -32,000, where single precision loses small differences.
    """
    data, at, out = open(path, "rb").read(), 0, b""

    def number(at):
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if data[at - 1] < 128:
                return value, at
    while at < len(data):
        begin = at
        tag, at = number(at)
        size, at = number(at)
        part = data[at:at + size]
        if tag >> 3 == 2:
            part = part.replace(b"\x18\x02", b"\x18\x01", 1)
        if tag >> 3 == 1:  # a piece: a byte, the length of its text, the text, a byte, its score
            at_score = 3 + part[1]
            rank, = struct.unpack("<f", part[at_score:at_score + 4])
            part = part[:at_score] + struct.pack("<f", log_score(rank)) + part[at_score + 4:]
        out += data[begin:at] + part
        at += size
    return out


def test_same_as_the_library(spark):
    import sentencepiece
    path = os.path.join(TOKENIZERS, P.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_proto=as_unigram(path))
    vocabulary = P.Pieces.read(path)
    vocabulary.scores = np.array([log_score(float(s)) for s in vocabulary.scores], np.float32)
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("text")
    texts = [t for t in TEXTS[:-1] if t] + [r.text[:600] for r in docs.collect()]
    tokens, count = P.Codec(vocabulary).encode(texts)
    got = np.split(tokens, np.cumsum(count)[:-1])
    def score(ids):
        return sum(float(vocabulary.scores[i]) for i in ids)
    for text, ids in zip(texts, got):
        want = library.encode_as_ids(text)
        # ties may be settled in other ways
        assert list(ids) == want or abs(score(ids) - score(want)) < 1e-3, text[:80]


def test_best_of_all_segmentations():
    r = random.Random(7)
    pieces = ["<unk>", "a", "b", "ab", "ba", "aab", P.MARK, P.MARK + "a", P.MARK + "ab", "bbb"]
    scores = np.array([0] + [-r.random() * 5 for _ in pieces[1:]], np.float32)
    vocabulary = P.Pieces(pieces, scores, np.array([p != "<unk>" for p in pieces]), np.full(256, -1, np.int32), 0)
    codec = P.Codec(vocabulary)

    def best(text):
        return max([0.0] if not text else [float(scores[i]) + best(text[len(p):]) for i, p in enumerate(pieces) if i and text.startswith(p)] or [-1e9])
    for _ in range(40):
        text = "".join(r.choice("ab ") for _ in range(r.randint(1, 11)))
        ids, _ = codec.encode([text])
        assert codec.decode(ids) == text
        assert abs(sum(float(scores[i]) for i in ids) - best(P.MARK + text.replace(" ", P.MARK))) < 1e-3


def test_round_trip(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS + [None])], "doc_id long, text string, tokens int")
    got = {r.doc_id: r for r in P.tokenized(docs, TOKENIZERS).collect()}
    # the marker character itself comes back as a blank
    assert [i for i, r in got.items() if not r.exact] == [len(TEXTS) - 1]
    assert got[len(TEXTS)].tokens is None and got[1].tokens == []
    assert P.tokenized(docs.limit(0), TOKENIZERS).collect() == []


def test_tokens_by_section(spark, monkeypatch):
    ranks = A.read_ranks(os.path.join(TOKENIZERS, A.RANKS))
    encoder = A.Encoder(ranks)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS + [None])], "doc_id long, text string")
    rows = A.section_tokens(docs, ranks).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert "".join(text[r.begin:r.end] for r in own) == text
        assert sum(r.n_tokens for r in own) == len(encoder.encoding.encode_ordinary(text))
    assert not [r for r in rows if r.doc_id == len(TEXTS)]
    text = "some words\n and more  of   them, it's 12 345 " * 30
    whole = encoder.token_ends(text)
    monkeypatch.setattr(A, "_PART", 50)
    assert (encoder.token_ends(text) == whole).all()


def test_token_across_a_border():
    # tokens end at 2, 6, 9; sections at 3, 4, 9: the token 2-6 has one, one and two bytes in them
    assert A.attribute(np.array([2, 6, 9]), np.array([3, 4, 9])).tolist() == [1, 0, 2]
    assert A.attribute(np.array([2, 4]), np.array([3, 4])).tolist() == [2, 0]
