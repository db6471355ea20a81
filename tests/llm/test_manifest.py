"""Manifests against a tree built in plain Python."""

import hashlib
import random

from pyspark.sql import functions as F

from opsframe.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def slow_tree(digests):
    """The root, and for each leaf its siblings from below to above."""
    paths, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for at, (_, members) in enumerate(run):
                for i in members:
                    paths[i].append("".join(d for j, (d, _) in enumerate(run) if j != at))
        nodes = [(sha("".join(d for d, _ in run)), [i for _, m in run for i in m]) for run in runs]
    return nodes[0][0], paths


def slow_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(leaf(row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [slow_tree(groups[name]) for name in names]
    root, above = slow_tree([t[0] for t in trees])
    return sorted((d, subroot, root, "".join(path + up)) for name, (subroot, paths), up in zip(names, trees, above)
                  for d, path in zip(groups[name], paths))


def test_against_a_plain_tree(spark):
    rng = random.Random(1)
    sizes = {"hot": 700, None: 17, "": 1, "é": 16, "Z": 33, "a": 2} | {f"s{i}": 1 + i % 3 for i in range(20)}
    rows, ids = [], iter(rng.sample(range(-2000, 5000), 3000))
    for source, size in sizes.items():
        rows += [(next(ids), source, rng.choice([None, "", "a\nb", "É" * i, f"text {i}"]), "x") for i in range(size)]
    # Repeated rows, one id twice, and rows without an id.
    rows += [rows[5], rows[5], (rows[6][0], "hot", "another", "x"), (None, "hot", "t", "x"), (None, "Z", None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, digest string").repartition(5)
    found = manifest.manifest(table, COLUMNS).select(
        "leaf", "subroot", "root", manifest.siblings(F.col("proof")).alias("s"),
        manifest.fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in found) == slow_manifest(rows)
    assert all(r.folded == r.root for r in found)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = [(i, "s", f"text {i}") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    received = manifest.row_digest("doc_id", "source", F.regexp_replace("text", " 3", " 4"))
    found = manifest.manifest(table, COLUMNS, keep={"received": received})
    wrong = found.where(manifest.fold(F.col("kept.received"), F.col("proof")) != F.col("root"))
    assert sorted(r.id for r in wrong.collect()) == [3, *range(30, 40)]


def test_small_tables(spark):
    schema = "doc_id long, source string, text string"
    assert manifest.manifest(spark.createDataFrame([], schema), COLUMNS).count() == 0
    one = manifest.manifest(spark.createDataFrame([(1, None, None)], schema), COLUMNS).first()
    assert one.leaf == one.subroot == one.root == leaf((1, None, None)) and one.proof == []
