"""Fingerprints and their groups against plain loops over all pairs."""

import random

import numpy as np
import xxhash

from opsframe.llm import simhash


def slow_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, ids, distance):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min(ids[j] for j in range(len(ids)) if group[j] == group[i]) for i in range(len(ids))]


ODD = [None, "", " \n\t ", "One", "ONE", "two words", "É x y z", "a b c d", "a b c d", "word " * 5000]


def test_fingerprint_follows_its_definition():
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices("Ab cd EF gh é".split(), k=rng.randint(1, 40))) for _ in range(50)]
    assert [simhash.fingerprint((t or "").encode()) for t in texts] == [slow_fingerprint(t) for t in texts]


def test_index_links_what_all_pairs_link():
    rng = random.Random(2)
    prints = set()
    for _ in range(30):  # clusters around common centres, so that chains of links occur
        centre = rng.getrandbits(64)
        for _ in range(20):
            centre ^= sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3)))
            prints.add(centre & (1 << 64) - 1)
    prints = np.array(sorted(prints), np.uint64)
    prints = prints[np.argsort(simhash.gray_rank(prints))]
    for distance in (0, 2, 3):
        found = simhash.close_groups(prints, np.ones(len(prints)), distance)
        expected = slow_components([int(p) for p in prints], list(range(len(prints))), distance)
        assert found.tolist() == expected


def test_groups_of_documents(spark):
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randrange(500)}" for _ in range(300)) for _ in range(20)]
    texts = ODD + base + [b.replace("w1 ", "x ") for b in base] + [base[0]] * 200
    rows = [(1000 - i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [slow_fingerprint(t) for _, t, _ in rows]
    expected = slow_components(prints, [r[0] for r in rows], 2)
    assert len(found) == len(rows)
    assert [found[r[0]].fingerprint & (1 << 64) - 1 for r in rows] == prints
    assert [found[r[0]].component_id for r in rows] == expected
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_one_row_stays_of_each_group(spark):
    rows = [(2, "a b c d", 1), (2, "a b c d", 2), (None, "a b c d", 3), (7, "a b c d", 4),
            (None, "one two three four", 5), (None, "one two three four", 6), (2, "another text with that id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long").repartition(3)
    kept = simhash.first_of_each_group(docs).collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.doc_id) == [("a b c d", 2), ("another text with that id", 2)]
    assert [r.text for r in kept if r.doc_id is None] == ["one two three four"]


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", 10, "x"), (2, "a b c", 20, "y")], "doc_id long, text string, _row int, row string")
    assert [tuple(r) for r in simhash.first_of_each_group(docs).collect()] == [(1, "a b c", 10, "x")]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
