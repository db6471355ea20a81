"""Scores against plain counts of words, pairs and triples, and the compressed levels against lists."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsframe.llm import lm
from opsframe.llm.elias_fano import EliasFano


@pytest.mark.parametrize("top", [1, 5, 300, 10**6, 2**40, 2**62])
def test_compressed_sequence(top):
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 50, 3000):
        values = np.unique(rng.integers(0, top, n))
        sequence = EliasFano(values)
        asked = np.concatenate([values, rng.integers(0, top + 2, 200), values + 1, [0]])
        place = {int(v): i for i, v in enumerate(values)}
        assert sequence.find(asked).tolist() == [place.get(int(v), -1) for v in asked]
        assert [int(sequence.find(asked[i:i + 1])[0]) for i in range(0, len(asked), 50)] == [
            place.get(int(v), -1) for v in asked[::50]]
        assert sequence.values(np.arange(len(values))).tolist() == values.tolist()


def slow_scores(texts, held_out):
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    train = [t for t, out in zip(tokens, held_out) if not out]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip([b"", *t], t))
    triples = Counter(p for t in train for p in zip([b"", b"", *t], [b"", *t], t))
    contexts = Counter()
    for (a, b, _), count in triples.items():
        contexts[a, b] += count
    n, v = sum(words.values()), len(words)
    found = []
    for own in tokens:
        single = [(words[w] + 1) / (n + v + 1) for w in own]
        mixed = [(pairs[a, b] + lm.PRIOR * p) / (words[a] + lm.PRIOR) for a, b, p in zip([b"", *own], own, single)]
        mixed = [(triples[a, b, c] + lm.PAIR_PRIOR * p) / (contexts[a, b] + lm.PAIR_PRIOR)
                 for a, b, c, p in zip([b"", b"", *own], [b"", *own], own, mixed)]
        found.append((len(own), sum(w in words for w in own), n,
                      sum(map(math.log10, single)), sum(map(math.log10, mixed))))
    return found


def test_scores(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = [f"W{i}é" for i in range(400)] + ["the"] * 300
    texts = [None, "", "the", "\n \t", "unseen words only"] + [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 200))) for _ in range(150)]
    texts += [texts[20]] * 10
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    monkeypatch.setattr(lm, "SHARD_TOKENS", 3000)
    found = lm.score(docs.repartition(4), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2).collect()
    expected = slow_scores(texts, held_out)
    assert len(found) == len(texts)
    for r in found:
        n, known, total, base, full = expected[r.id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.id], n, known, total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score == pytest.approx(full, rel=1e-3)


def test_context_of_two_words(spark):
    texts = ["a x c", "b x d"] * 200 + ["a x d", "a x c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r.score for r in lm.score(docs, F.col("doc_id") >= 400).collect()}
    assert found[401] > found[400] + 0.1


def test_requests_for_counts_are_small():
    """A triple is asked for in less than four bytes, and every pair and triple is counted."""
    rng = np.random.default_rng(1)
    texts = [" ".join(map(str, rng.zipf(1.3, 300) % 10**6)).encode() for _ in range(1000)]
    words, parts = lm.Block.of_texts(texts, np.ones(len(texts), bool))
    block = lm.Block(*lm.unpack(lm.pack(*parts)))
    count = np.bincount(block.tokens)
    numbers = np.empty(len(words), np.int64)
    numbers[np.argsort(-count)] = np.arange(1, len(words) + 1)
    triples = lm.Triples(block, numbers, numbers[count > len(block.tokens) * lm.FREQUENT], 8)
    requests = [request for _, request in triples.requests()]
    assert sum(map(len, requests)) < 4 * len(triples.triples)
    pair, triple = triples.counted([lm.triple_answers([request])[0] for request in requests])
    tokens = block.tokens.tolist()
    pairs = Counter(zip(block.before.tolist(), tokens))
    assert pair.tolist() == [pairs[p] for p in zip(block.before.tolist(), tokens)]
    assert sum(1 / triple) == pytest.approx((triples.triples % triples.span != lm.ANY).sum())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    assert [r.n_known for r in lm.score(docs, F.lit(True)).collect()] == [0, 0]
    assert lm.score(docs.limit(0), F.lit(True)).count() == 0
