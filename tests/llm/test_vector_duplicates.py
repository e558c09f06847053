"""Near vectors against a comparison of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.llm.vector_duplicates import find_near_vectors
from reviewlens.llm.vector_graph import build, links

_SCHEMA = "vec_id long, embedding array<double>, label string, n int"


def _vectors(seed=0, dimensions=12):
    rnd = np.random.Generator(np.random.PCG64(seed))
    out = [rnd.standard_normal((60, dimensions))]
    for size, spread in ((150, 0.01), (80, 0.25), (80, 0.4), (40, 0.0)):
        out.append(rnd.standard_normal(dimensions) + spread * rnd.standard_normal((size, dimensions)))
    return np.vstack(out) * rnd.uniform(0.1, 9, (410, 1))


def _expected(rows):
    at = [i for i, (_, v, g, _) in enumerate(rows) if g is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    linked = np.zeros((len(rows), len(rows)), bool)
    for i in at:
        for j in at:
            a, b = rows[i][1], rows[j][1]
            if i != j and rows[i][2] == rows[j][2] and len(a) == len(b):
                linked[i, j] = np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.93
    label = np.arange(len(rows))
    for i, j in zip(*np.nonzero(linked)):
        label[label == max(label[i], label[j])] = min(label[i], label[j])
    keys = {}
    for (key, *_), x in zip(rows, label):
        keys.setdefault(x, []).extend([] if key is None else [key])
    first = [min(keys[x], default=None) for x in label]
    return sorted(((r[0], int(n), f, r[0] == f) for r, n, f in zip(rows, linked.sum(1), first)), key=str)


@pytest.mark.parametrize("shard_values", [1 << 22, 1000])
def test_links_equal_those_of_all_pairs(spark, shard_values):
    rows = [(i if i % 50 else None, v.tolist(), "ab"[i % 3 == 0], 1) for i, v in enumerate(_vectors())]
    odd = [None, [], [0.0] * 12, [None, *[1.0] * 11], [float("nan"), *[1.0] * 11], [float("inf"), *[1.0] * 11], [1.0], [2.0], [1e300] * 12, [1e-300] * 12]
    rows += [(1000 + i, v, "a", 1) for i, v in enumerate(odd)] + [(2000, rows[1][1], None, 1), rows[100], rows[100]]
    found = find_near_vectors(spark.createDataFrame(rows, _SCHEMA), shard_values=shard_values).collect()
    expected = _expected([r if r[1] != [1e300] * 12 and r[1] != [1e-300] * 12 else (r[0], [1.0] * 12, *r[2:]) for r in rows])
    assert sorted(map(tuple, found), key=str) == expected


def test_graph_finds_links_among_many_vectors():
    rnd = np.random.Generator(np.random.PCG64(4))
    vectors = rnd.standard_normal((3000, 64))
    vectors = np.vstack([vectors, vectors[:1000] + 0.3 * rnd.standard_normal((1000, 64)), vectors[0] + 0.2 * rnd.standard_normal((600, 64))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shard = build(vectors, np.arange(len(vectors)), 0.93)
    found, expected = links(shard, vectors, 0.93)[0], (vectors @ vectors.T >= 0.93).sum(1)
    assert (found <= expected).all()
    assert found.sum() >= 0.98 * expected.sum()
    assert (links(shard, shard.vectors, 0.93, shard.ball)[0] >= 1).all()


def test_empty_table(spark):
    assert find_near_vectors(spark.createDataFrame([], _SCHEMA)).count() == 0
