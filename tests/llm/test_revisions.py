"""Fingerprints of versions of texts."""

import hashlib
import random

from pyspark.sql import functions as F

from opsframe.llm import revisions


def trees(spark, pairs):
    table = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)],
                                  "id int, a string, b string, clauses string")
    return revisions.add_tree(revisions.add_tree(table, "a", "tree_a"), "b", "tree_b")


def compared(spark, pairs):
    a, b = F.col("tree_a"), F.col("tree_b")
    return trees(spark, pairs).select(
        "id", a["root"].alias("a"), b["root"].alias("b"), revisions.likeness(a["clauses"], b["clauses"]).alias("near"),
        revisions.changed_paragraphs(a, b).alias("changed")).orderBy("id").collect()


def slow_root(text):
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    sections, last = [], []
    for paragraph in text.split("\n"):
        last.append(sha(paragraph))
        if last[-1][0] == "0":
            sections.append(last)
            last = []
    return sha("".join(sha("".join(s)) for s in sections + [last] * bool(last)))


def test_roots_are_equal_for_equal_texts_only(spark):
    odd = [None, "", "\n", " ", "a", "a\n", "\na", "a\nb", "ab", "É", "line\n" * 3000, "w " * 50000]
    rng = random.Random(1)
    odd += ["\n".join(f"p{rng.randrange(99)}" for _ in range(rng.randrange(80))) for _ in range(30)]
    found = compared(spark, [(t, t) for t in odd])
    assert [r.a for r in found] == [slow_root(t or "") for t in odd]
    assert all(r.a == r.b and r.near == 1.0 and r.changed == [] for r in found)
    assert len({r.a for r in found}) == len({t or "" for t in odd})


def test_edits_are_located(spark):
    rng = random.Random(2)
    pairs, expected = [], []
    for _ in range(60):
        old = [f"paragraph {rng.random()}, of two clauses." for _ in range(rng.randint(1, 120))]
        new, at = list(old), rng.randrange(len(old))
        kind = rng.choice(["change", "insert", "delete"])
        if kind == "delete":
            del new[at]
        elif kind == "insert":
            new.insert(at, "another one, as well.")
        else:
            new[at] = "another one, as well."
        pairs.append(("\n".join(old), "\n".join(new)))
        expected.append([] if kind == "delete" and new else [at])
    found = compared(spark, pairs)
    assert [r.changed for r in found] == expected
    assert all(r.a != r.b and r.near < 1 for r in found)
    assert all(r.near > 0.9 for r, (old, _) in zip(found, pairs) if old.count("\n") > 50)


def test_likeness_is_the_shared_part(spark):
    text = " ".join(f"Clause number {i}." for i in range(10, 90))
    half = text[:len(text) // 2]
    found = compared(spark, [(text, half + "Nothing else. " * 3), (text, "Nothing in common."), ("", "x"), (text, half)])
    assert 0.6 < found[0].near < 0.7 and found[1].near == found[2].near == 0 and 0.6 < found[3].near < 0.7


def test_no_rows_and_any_column_names(spark):
    names = ["row", "ends", "sections", "paragraphs", "clauses", "text"]
    table = spark.createDataFrame([tuple("abcdef")], names)
    assert revisions.add_tree(table, "text", "tree").columns == [*names, "tree"]
    assert revisions.add_tree(table, "text", "tree").first()[:6] == tuple("abcdef")
    assert revisions.add_tree(table.limit(0), "text", "text").collect() == []
