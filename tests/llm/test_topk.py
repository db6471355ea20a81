"""Nearest vectors against a search of all pairs."""

import math

import numpy as np

from opsframe.llm import topk


def slow(vectors, queries, k):
    whole = {i: [math.floor(1024 * float(x)) for x in v] for i, v in vectors
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q in queries:
        if q in whole:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return found


def test_against_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(np.float32(x)) for x in rng.normal(size=8) * (1 + i % 3)]) for i in range(1500)]
    vectors += [(i, vectors[7][1]) for i in range(1500, 2300)]  # many ties
    vectors += [(2300, None), (2301, [1.0, None] * 4), (2302, [float("nan")] * 8), (2303, [float("inf")] * 8),
                (2304, [0.0] * 8), (2305, []), (2306, [1e7] * 8)]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<float>, rank int")
    asked = table.where("vec_id % 100 = 0 or vec_id > 2290")
    expected = slow(vectors, [i for i, _ in vectors if i % 100 == 0 or i > 2290], 10)
    for shard_rows in (1 << 16, 400, 20):
        monkeypatch.setattr(topk, "SHARD_ROWS", shard_rows)
        assert {tuple(r) for r in topk.nearest(table, asked if shard_rows > 20 else asked.limit(0)).collect()} == (
            expected if shard_rows > 20 else set())


def test_few_vectors_and_large_numbers(spark):
    vectors = [(0, [3e9, 1.5]), (1, [2e9, -7.25]), (2, [-1.0, 0.1])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.id, r.score) for r in topk.nearest(table, table).collect()}
    exact = {(a, b, sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(v, w)))
             for a, v in vectors for b, w in vectors if a != b}
    assert found == {(a, b, min(max(s, -2**63 + 2), 2**63 - 1)) for a, b, s in exact}
