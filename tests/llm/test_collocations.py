"""Phrases against plain counting over texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rowsentry.llm import collocations as C


def plain(rows, min_count, top, covered):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    f[lang][tuple(words[i:i + size])] += 1
    found = []
    for lang in f:
        candidates = {p: a for p, a in f[lang].items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            cuts = [(2_000_000 * a // (f[lang][p[:k]] + f[lang][p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), f[lang][p[:k]], f[lang][p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(found)


@pytest.mark.parametrize("shard_words, min_count, top", [(40, 3, 25), (10_000, 3, 2000), (300, 1, 50)])
def test_same_as_counting(spark, shard_words, min_count, top):
    r = random.Random(shard_words)
    words = ["a", "B", "cé", "\x0bx", "日", "y\xa0z", "Aa", "a.a", "\x00", *"defgh"]
    rows = [(r.choice(["en", "en", "fr", None]), r.choice([None, "", " .. ", "\t"]) if i % 20 == 0 else
             "".join(r.choice(words[:r.choice([3, 14])]) + r.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(r.randint(1, 30)))) for i in range(150)]
    rows.append(("en", "very long " * 300))
    docs = spark.createDataFrame([(*x, 1) for x in rows], "lang string, text string, n int").repartition(3)
    got = C.collocations(spark, docs, min_count, top=top, shard_words=shard_words)
    assert sorted(tuple(x) for x in got.collect()) == plain(rows, min_count, top, 80)


def test_empty_table(spark):
    assert C.collocations(spark, spark.createDataFrame([("en", None)], "lang string, text string")).collect() == []


def test_intervals_of_an_index():
    ids = np.array([1, 2, 1, 2, 3, 0, 2, 1, 2, 0], np.int32)
    index = C.ShardIndex.build(ids)
    inside, begins, counts = index.single_words()
    seen = {tuple(int(w[i]) for w in index.words_from(begins, 1)): int(counts[i]) for i in range(len(begins))}
    for size in (2, 3, 4):
        inside, begins, counts = index.extend(inside)
        words = index.words_from(begins, size)
        seen |= {tuple(int(w[i]) for w in words): int(counts[i]) for i in range(len(begins))}
    want = Counter(tuple(map(int, ids[i:i + m])) for m in range(1, 5) for i in range(len(ids) - m + 1) if 0 not in ids[i:i + m])
    assert seen == dict(want)
