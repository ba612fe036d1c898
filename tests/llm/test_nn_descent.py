"""Groups of similar vectors against a comparison of all pairs, on vectors made up for the test."""

import numpy as np

from rowsentry.llm import nn_descent as N


def brute_force(rows):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)}
    ids = sorted(good)
    x = np.stack([good[i] / np.abs(good[i]).max() for i in ids])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(ids))
    while True:
        new = np.where(near, group, len(ids)).min(1)
        new = np.minimum(group, new)
        if (new == group).all():
            break
        group = new
    out = {i: (0, i) for i, _ in rows}
    return out | {i: (int(near[k].sum()), ids[group[k]]) for k, i in enumerate(ids)}


def test_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(N, "GROUP_BLOCK", 16)
    r = np.random.default_rng(5)
    x = r.normal(size=(400, 24))
    crowd = x[0] + 0.12 * r.normal(size=(70, 24))
    pairs = x[1:40] + 0.3 * r.normal(size=(39, 24))
    rows = [v.tolist() for v in (*x, *crowd, *pairs)] + [x[3].tolist()] * 5 + [(2 * x[3]).tolist()]
    rows += [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23, (1e-200 * x[5]).tolist()]
    rows = list(zip(r.permutation(5000)[:len(rows)].tolist(), rows))
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, vector string")
    got = {x.vec_id: (x.n_links, x.component_id) for x in N.near_duplicates(spark, table).collect()}
    assert got == brute_force(rows)


def test_loose_links_between_tight_groups(spark, monkeypatch):
    monkeypatch.setattr(N, "AUDIT", 1)  # so that the search itself has to find them
    monkeypatch.setattr(N, "BLOCK", 32)
    r = np.random.default_rng(7)
    q = np.linalg.qr(r.normal(size=(48, 48)))[0]
    rows = list(r.normal(size=(300, 48)))
    for k, size in enumerate((11, 11, 90)):  # cosine 0.92 between the two groups of a pair, about 0.999 inside
        for centre in (q[2 * k], 0.92 * q[2 * k] + (1 - 0.92 ** 2) ** 0.5 * q[2 * k + 1]):
            rows += list(centre + 0.003 * r.normal(size=(size, 48)))
    rows = list(zip(r.permutation(5000)[:len(rows)].tolist(), (v.tolist() for v in rows)))
    got = {x.vec_id: (x.n_links, x.component_id) for x in N.near_duplicates(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == brute_force(rows)


def test_shorter_vectors_count_as_if_zeros_followed(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [2.0]), (3, [1.0, 0.1]), (4, [0.0, 0.0, 1.0]), (5, [0.0, 1.0]), (6, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {x.vec_id: (x.n_links, x.component_id) for x in N.near_duplicates(spark, table).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (0, 5), 6: (0, 6)}


def test_empty_table(spark):
    assert N.near_duplicates(spark, spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
