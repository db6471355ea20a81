"""Ranked search against the score's definition over all pairs."""

import math
import random
import re
from collections import Counter

import numpy as np

from opsframe.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_rank(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for name, text in queries:
        scored = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (
                1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0))
        found += [(name, rank, None if unnamed else i, -s) for rank, (s, unnamed, i) in enumerate(sorted(scored)[:k], 1)]
    return Counter(found)


# Invented texts with marks, other alphabets, digits and repeated words.
ODD = [None, "", " ...\n\t!", "Été ÉTÉ été", "a_b-c d'e", "中文 中文。x", "one two three", "x1 1x 42", "w1 " * 4000]


def test_against_all_pairs(spark, monkeypatch):
    rng = random.Random(1)
    draw = lambda topic, size: " ".join(f"w{topic + int(rng.paretovariate(0.7)) % 60}" for _ in range(size))
    docs = [(3000 - i, draw(40 * (i % 5), rng.randint(1, 60))) for i in range(1200)]
    docs += [(i, docs[3][1]) for i in range(100)]  # many ties
    docs += [(5000 + i, t) for i, t in enumerate(ODD)] + [(None, docs[3][1]), (None, "w1 W2"), (3000, "w1"), (3000, "w1")]
    queries = [(i, draw(40 * (i % 5), 12)) for i in range(30)]
    queries += [(100 + i, t) for i, t in enumerate(ODD)] + [(0, "w1 w1 nowhere"), (None, "w3"), (200, docs[3][1])]
    table = spark.createDataFrame([(i, t, 1, 1) for i, t in docs], "doc_id long, text string, rank int, id int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    expected = slow_rank(docs, queries, 20)
    for shard_rows, cells in ((1 << 13, 1 << 22), (300, 900)):
        monkeypatch.setattr(ranking, "SHARD_ROWS", shard_rows)
        monkeypatch.setattr(ranking, "BLOCK_CELLS", cells if shard_rows > 300 else 2000)
        assert Counter(map(tuple, ranking.rank(table, asked).collect())) == expected


def test_balls_out_of_reach_are_left_out():
    rng = np.random.default_rng(1)
    topics = [np.arange(50) + 50 * t for t in range(8)]
    rows = [np.sort(rng.choice(topics[i % 8], 20, replace=False)) for i in range(4000)]
    sparse = ranking.Rows(np.full(4000, 20), np.concatenate(rows), rng.integers(1, 1000, 80000))
    queries = np.zeros((8, 400))
    for t in range(8):
        queries[t, topics[t][:10]] = 7
    best = ranking.Best(8, 5)
    ids = np.arange(4000)
    scored = ranking.search(ranking.BallTree(sparse, 400), queries, ids, np.zeros(4000, bool), best)
    for query, (scores, found, _) in zip(queries, best.found):
        exact = sparse.times(query).astype(int)
        order = np.lexsort((ids, -exact))[:5]
        assert found.tolist() == order.tolist() and scores.tolist() == exact[order].tolist()
    assert scored < 0.3 * 8 * 4000


def test_scores_beyond_doubles_are_exact():
    values = np.array([2**40 + 1, 2**40, 2**40 + 3])
    rows = ranking.Rows(np.array([1, 1, 1]), np.zeros(3, np.int32), values)
    best = ranking.Best(1, 2)
    ranking.search(ranking.BallTree(rows, 1), np.array([[2.0**21 + 1]]), np.arange(3), np.zeros(3, bool), best)
    assert best.found[0][0].tolist() == [int(v) * (2**21 + 1) for v in values[[2, 0]]]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.rank(docs, some).count() == 0
    assert ranking.rank(some.withColumnRenamed("item_id", "doc_id"), some.limit(0)).count() == 0
    assert ranking.rank(some.withColumnRenamed("item_id", "doc_id"), some).columns == ["query_id", "rank", "id", "score"]
