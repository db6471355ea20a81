"""Versions of customers equal those found by applying the requests one at a time."""

from __future__ import annotations

import pytest

from opsframe.operators import customers as C
from opsframe.sources.tables import read_table


def replayed(customers: list, valid: list) -> set:
    current = {r.id: [1, tuple(r[f] for f in C.FIELDS), None] for r in customers}
    next_id, ended = max(current) + 1, set()
    for r in sorted(valid, key=lambda r: r.seq):
        fields = tuple(r[f] for f in C.FIELDS)
        if r.method == "POST":
            current[next_id] = [1, fields, r.seq]
            next_id += 1
        elif r.id in current:
            number, old, since = current[r.id]
            if r.method == "DELETE":
                del current[r.id]
            elif fields != old:
                current[r.id] = [number + 1, fields, r.seq]
            else:
                continue
            ended.add((r.id, number, *old, since, r.seq))
    return ended | {(i, number, *fields, since, None) for i, (number, fields, since) in current.items()}


@pytest.mark.parametrize("block", [1_000_000, 40])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_versions_equal_a_replay(spark, data_dir, dataset, block):
    root = f"{data_dir}/{dataset}"
    customers = read_table(spark, root, "customers")
    valid = C.valid_requests(read_table(spark, root, "customer_requests"))
    want = replayed(customers.collect(), valid.collect())
    got = [tuple(r) for r in C.versions(customers, valid, C.high_water_mark(customers), block).collect()]
    assert len(got) == len(want) and set(got) == want


def test_hot_row_with_equal_updates_across_blocks(spark):
    table = spark.createDataFrame([(1, "a", "x", "x", "s")], "id long, name string, country_of_birth string, "
                                  "country_of_residence string, segment string")
    names = "aabbbacc"
    valid = spark.createDataFrame([(seq, "PUT", 1, name, "x", "x", "s") for seq, name in enumerate(names, 1)]
                                  + [(9, "DELETE", 1, None, None, None, None), (10, "PUT", 1, "z", "x", "x", "s")],
                                  "seq long, method string, " + "id long, name string, country_of_birth string, "
                                  "country_of_residence string, segment string")
    got = [(r.version, r.name, r.from_seq, r.to_seq) for r in C.versions(table, valid, 1, block=2).collect()]
    assert sorted(got) == [(1, "a", None, 3), (2, "b", 3, 6), (3, "a", 6, 7), (4, "c", 7, 9)]
