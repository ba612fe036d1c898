"""SimHash groups against a brute-force version on texts made up for the test."""

import random
import re

import xxhash

from rowsentry.llm import simhash as S


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, bits):
    root = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] > root[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    root[b], changed = root[a], True
    return root


def test_same_as_brute_force(spark, tmp_path):
    r = random.Random(4)
    words = ["".join(r.choice("abcÀé.X") for _ in range(5)) for _ in range(300)]
    texts = [None, "", " \n", "Two words", "two  words", "one word", "a a a a a a"]
    for _ in range(25):
        base = [r.choice(words) for _ in range(r.randint(1, 200))]
        texts += [" ".join(base), "\t".join(base[:-1] + ["changed"]), " ".join(base + base[:1])]
    docs = list(zip(r.sample(range(1000), len(texts)), texts))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    prints = {d: brute_fingerprint(t) for d, t in docs}
    root = groups(prints, 4)
    got = {x.doc_id: (x.fingerprint, x.component_id) for x in S.simhash_groups(spark, str(tmp_path)).collect()}
    assert got == {d: (f"{p:016x}", root[d]) for d, p in prints.items()}


def test_chains_and_every_distance(spark):
    r = random.Random(5)
    prints = []
    for bits in range(7):
        p = r.getrandbits(64)
        prints += [p, p ^ sum(1 << b for b in r.sample(range(64), bits))]
    p = r.getrandbits(64)
    for _ in range(12):  # a chain: neighbours are linked, its ends are far apart
        prints.append(p)
        p ^= sum(1 << b for b in r.sample(range(64), 4))
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in set(prints)]
    scratch = S.Scratch(spark, "test")
    links = S.close_pairs(spark, spark.createDataFrame(signed, "fingerprint long"), 4, 8, scratch, passes=2)
    got = {x.id: x.component_id for x in S.components(spark, links, scratch).collect()}
    want = groups({x: x % (1 << 64) for x, in signed}, 4)
    assert {a for a in want if sum(want[b] == want[a] for b in want) > 1} == set(got)
    assert all((got[a] == got[b]) == (want[a] == want[b]) for a in got for b in got)


def test_long_text_in_parts(monkeypatch):
    text = "some words, SOME more\nwords and  a few others " * 20
    whole = S.fingerprint(text)
    monkeypatch.setattr(S, "_PART", 17)
    assert S.fingerprint(text) == whole == brute_fingerprint(text)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(5, "the same text in two rows", "x"), (2, "The same text in two rows", "y"), (9, "another one", None)],
                                 "doc_id long, text string, component_id string")
    assert {tuple(x) for x in S.one_of_each_group(spark, docs).collect()} == {(2, "The same text in two rows", "y"), (9, "another one", None)}
    assert S.one_of_each_group(spark, docs.limit(0)).collect() == []
