"""Lines shared by many documents, against plain counting over texts made up for the test."""

import random
import re
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest

from rowsentry.llm import line_bitmaps as L


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def plain(docs, min_docs, keep_first=False):
    having = defaultdict(set)
    for d, text in docs.items():
        for line in (text or "").split("\n"):
            having[key(line)].add(d)
    seen, kept = set(), {}
    for d in sorted(docs):
        left = []
        for line in (docs[d] or "").split("\n"):
            k = key(line)
            if not k or len(having[k]) < min_docs or keep_first and k not in seen:
                left.append(line)
            seen.add(k)
        kept[d] = "\n".join(left)
    return kept


@pytest.mark.parametrize("min_docs, keep_first", [(2, False), (2, True), (4, True), (10, False)])
def test_same_as_counting(spark, min_docs, keep_first):
    r = random.Random(min_docs)
    lines = ["Common", "", " \t", "ÀÉ", *("".join(r.choice("aBcé \x0c") for _ in range(r.randint(0, 6))) for _ in range(60))]
    docs = {d: r.choice([None, ""]) if d % 17 == 0 else "\n".join(
        r.choice([str.upper, str])(r.choice(lines[:r.choice([4, 64])])) for _ in range(r.randint(1, 12))) for d in r.sample(range(900), 150)}
    table = spark.createDataFrame([(d, t, b"x") for d, t in docs.items()] + [(None, "Common", b"")], "doc_id long, text string, keep binary")
    rows = L.keep_bitmaps(spark, table.unionByName(table.limit(5)), min_docs, keep_first).collect()
    got = {x.doc_id: L.kept_lines((docs[x.doc_id] or "").encode(), x.keep).decode() for x in rows}
    assert got == plain(docs, min_docs, keep_first) and len(rows) == len(docs)
    for x in rows:
        assert x.n_lines == (docs[x.doc_id] or "").count("\n") + 1
        assert (x.keep is None) == (x.n_dropped == 0)


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_lines_that_cross_ranges_and_batches(size):
    """The ranges of one sorted table, cut anywhere, must agree with the whole."""
    r = random.Random(size)
    rows = sorted({(bytes([0] * 15 + [r.choice([1, 1, 1, 2, 3, 4, 5])]), r.randint(0, 40)) for _ in range(150)})
    having = defaultdict(set)
    for k, d in rows:
        having[k].add(d)
    want = {(d, d == min(having[k]), k[-1]) for k, d in rows if len(having[k]) >= 7}
    for cuts in ([], [30], sorted(r.sample(range(len(rows)), 9)), list(range(1, len(rows)))):
        found = []
        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
            part = pa.RecordBatch.from_pylist([{"digest": k, "doc_id": d, "lines": [k[-1]]} for k, d in rows[a:b]],
                                              pa.schema([("digest", pa.binary()), ("doc_id", pa.int64()), ("lines", pa.list_(pa.int32()))]))
            batches = (part.slice(i, size) for i in range(0, part.num_rows, size))
            found += [x for batch in L._shared_in_range(7)(batches) for x in batch.to_pylist()]
        total, least = defaultdict(int), {}
        for x in found:
            if x["open"]:
                total[x["open"]] += x["docs"]
                least[x["open"]] = min(x["doc_id"], least.get(x["open"], 99))
        got = [(x["doc_id"], x["first"] if not x["open"] else x["doc_id"] == least[x["open"]], x["lines"][0]) for x in found
               if x["lines"] and (not x["open"] or total[x["open"]] >= 7)]
        assert len(got) == len(set(got)) and set(got) == want, cuts


def test_empty_table_and_one_very_long_text(spark):
    docs = spark.createDataFrame([(1, "a\nb\n" * 200_000), (2, "A")], "doc_id long, text string")
    assert L.keep_bitmaps(spark, docs.limit(0)).collect() == []
    long, short = sorted(L.keep_bitmaps(spark, docs, 2).collect())
    assert (long.n_lines, long.n_dropped, short.n_dropped) == (400_001, 200_000, 1)
    assert len(long.keep) < 1000 and len(zlib.decompress(long.keep)) == 50_001
