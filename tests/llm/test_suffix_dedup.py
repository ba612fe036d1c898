"""Removal of repeated strings against a brute-force version on texts made up for the test."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from rowsentry.llm import suffix_dedup as S


def brute_force(texts, length):
    first, out = {}, {}
    data = {d: (t or "").encode() for d, t in texts}
    for d in sorted(data):
        for s in range(len(data[d]) - length + 1):
            first.setdefault(data[d][s:s + length], d)
    for d, b in data.items():
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - length + 1):
            if first[b[s:s + length]] < d:
                gone[s:s + length] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        left = bytes(x for x, g in zip(b, gone) if not g)
        out[d] = (len(b), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())
    return out


def made_up_texts(seed):
    r = random.Random(seed)
    words = ["".join(r.choice("abcdéß ") for _ in range(r.randint(1, 7))) for _ in range(60)]
    text = lambda n: " ".join(r.choice(words) for _ in range(n))
    passages = [text(r.randint(8, 40)) for _ in range(6)]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 300, "a" * 130, "ab" * 90, passages[0]]
    for _ in range(60):
        t = text(r.randint(0, 60)) + r.choice(passages)[r.randint(0, 9):] + text(r.randint(0, 30)) + r.choice(["", "a" * 77])
        texts.append(t)
        if r.random() < .5:
            i = r.randint(0, len(t))
            texts.append(r.choice([t, t[:i] + "X" + t[i:], t[i:], t + t]))
    r.shuffle(texts)
    return list(zip(r.sample(range(10_000), len(texts)), texts))


def test_same_as_brute_force(spark, tmp_path):
    texts = made_up_texts(1)
    folder = str(tmp_path)
    spark.createDataFrame([(d, t, "x") for d, t in texts], "doc_id long, text string, at string").repartition(3) \
        .write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in S.repeated_strings(spark, folder).collect()}
    assert got == brute_force(texts, S.LENGTH)


def test_long_texts_in_parts_and_frequent_anchors(spark, monkeypatch):
    monkeypatch.setattr(S, "HOT", 3)
    texts = made_up_texts(2)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in S.remove_repeats(spark, docs, chunk=90).collect()}
    assert got == {d: x[3] for d, x in brute_force(texts, S.LENGTH).items()}


def test_sorted_suffixes_are_in_order():
    data = np.frombuffer(b"abracadabra-abracadabra-banana-aaaaaaaaaaaaaaaaaa", np.uint8)
    starts, group = np.arange(30), np.arange(30) % 2
    order = S.sort_suffixes(S.PrefixHashes(data), starts, group, 10)
    keys = [(group[i], data[i:i + 10].tobytes()) for i in order]
    assert keys == sorted(keys)


def test_empty_table_and_text_column(spark):
    none = spark.createDataFrame([], "doc_id long, text string, kept string")
    assert S.without_repeats(spark, none).collect() == []
    twice = "é" * 40 + " the same words stand in both documents, and more than fifty bytes of them"
    docs = spark.createDataFrame([(1, twice, "a"), (2, twice, "b"), (3, "own " + twice + "!", "c"), (4, None, None)],
                                 "doc_id long, text string, kept string")
    assert {r.doc_id: (r.text, r.kept) for r in S.without_repeats(spark, docs).collect()} == \
        {1: (twice, "a"), 3: ("own !", "c"), 4: (None, None)}


def test_places_and_blocks_are_dealt_out_in_one_row_for_each_bucket():
    class Plan:
        def __getattr__(self, name):
            def step(*args):
                if name == "mapInArrow":
                    self.send = args[0]
                return self
            return step

    r = random.Random(3)
    texts = ["".join(r.choice("abcdefgh ") for _ in range(400)) for _ in range(60)]
    data = [pa.array(range(60), pa.int64()), pa.array(texts)]
    anchors, blocks, buckets = Plan(), Plan(), 5
    S.shared_anchors(anchors, 50, buckets, 500, 1000)  # 500 bytes are hashed at a time
    rows = sum(b.num_rows for b in anchors.send([pa.RecordBatch.from_arrays(data, names=["doc_id", "text"])]))
    assert rows == buckets
    every = pa.array([list(range(400))] * 60, pa.list_(pa.int64()))
    S.earlier_spans(blocks, 50, buckets, 500, np.zeros(0, np.uint64))
    sent = list(blocks.send([pa.RecordBatch.from_arrays([*data, every], names=["doc_id", "text", "at"])]))
    assert sum(b.num_rows for b in sent) == buckets
    for row in (row for b in sent for row in b.to_pylist()):  # every block stands beside its own bytes
        ends = np.cumsum(row["size"])
        assert all(row["bytes"][e - n:e].decode() == texts[d][a:a + n] for d, a, n, e in zip(row["doc"], row["at"], row["size"], ends))
