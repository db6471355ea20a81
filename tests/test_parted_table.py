"""Tables in parts: which parts a change writes, and the daily batches against a replay."""

import datetime as dt
import glob

import pandas as pd
import pytest
from pyspark.sql import functions as F

from opsframe.operators import customers as C
from opsframe.plans import customers as P
from opsframe.sources.parts import PartedTable
from test_customers_replay import replay


def files(path):
    return {f for f in glob.glob(f"{path}/rows-*/**/*.parquet", recursive=True)}


def test_a_small_batch_writes_a_small_share_of_the_table(spark, data_dir, out_dir):
    src = f"{data_dir}/sf0.01"
    requests = spark.read.parquet(f"{src}/customer_requests.parquet")
    customers = spark.read.parquet(f"{src}/customers.parquet")
    table = PartedTable(spark, out_dir, width=20)
    P.create_table(table, customers)
    first, before = files(out_dir), table.parts()
    batch = requests.where("seq <= 30")
    P.apply_request_batch(table, batch)
    assert len(files(out_dir) - first) < 0.3 * len(before)
    kept = set(before.values()) & set(table.parts().values())
    assert len(kept) > 0.7 * len(before)
    want = C.apply_requests(customers, batch, C.high_water_mark(customers))
    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    # Another reader finds the same parts.
    again = PartedTable(spark, out_dir, width=20)
    assert again.parts() == table.parts() and again.read().count() == table.meta()["rows"]
    keys = want.limit(3).select("id")
    assert sorted(r.id for r in again.lookup(keys).collect()) == sorted(r.id for r in keys.collect())
    table.remove_superseded(keep=1)
    assert table.read().count() == table.meta()["rows"]
    assert len(files(out_dir)) < len(first) + 0.3 * len(before)


def test_parts_can_empty_and_return(spark, out_dir):
    table = PartedTable(spark, out_dir, width=10)
    rows = spark.createDataFrame([(i, f"v{i}") for i in (-5, 1, 2, 15, 30)], "id bigint, v string")
    table.commit(rows)
    assert sorted(table.parts()) == [-1, 0, 1, 3]
    table.commit(rows.where("id = 2"), parts=[0, 1])
    assert sorted(r.id for r in table.read().collect()) == [-5, 2, 30]
    table.commit(rows.limit(0), parts=[-1, 0, 3])
    assert table.read().collect() == [] and table.read().columns == ["id", "v"]
    table.commit(rows.where("id = 15"), parts=[1])
    assert [r.id for r in table.read().collect()] == [15]


def test_several_tasks_write_a_large_part(spark, out_dir):
    table = PartedTable(spark, out_dir, width=1_000_000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.commit(spark.range(0, 2_000_000, 1000))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(table.parts()) == [0, 1] and len(files(out_dir)) > 4
    assert table.read([1]).count() == 1000


def test_only_named_rows_are_settled(spark, out_dir, monkeypatch):
    rows = spark.range(1, 101).select("id", *[F.lit("x").alias(c) for c in C.FIELDS])
    table, settle, seen = PartedTable(spark, out_dir), C.settle, []
    P.create_table(table, rows)
    monkeypatch.setattr(C, "settle", lambda stored, *rest: seen.append(stored.count()) or settle(stored, *rest))
    log = [(1, "PUT", 5, "y"), (2, "DELETE", 6, None), (3, "POST", None, "z"), (4, "PUT", 999, "y"), (5, "PATCH", 7, "y")]
    requests = spark.createDataFrame([(*r, r[3], r[3], r[3]) for r in log], ["seq", "method", "id", *C.FIELDS])
    P.apply_request_batch(table, requests)
    P.apply_request_batch(table, requests.selectExpr("seq + 5 as seq", "'PATCH' as method", "id", *C.FIELDS))
    assert seen == [2, 0] and table.meta()["rejected"] == 5
    want = {i: "x" for i in range(1, 101) if i != 6} | {5: "y", 101: "z"}
    assert {r.id: r.name for r in table.read().collect()} == want


def slow_batches(root):
    customers = pd.read_parquet(f"{root}/customers.parquet").astype(object)
    customers = customers.where(customers.notna(), None)
    table = {r.id: tuple(getattr(r, f) for f in C.FIELDS) for r in customers.itertuples()}
    log = pd.read_parquet(f"{root}/customer_requests.parquet", dtype_backend="pyarrow").drop_duplicates("seq")
    log = log.astype(object).where(log.notna(), None)
    highest, found = max(table), []
    for day, rows in sorted(log.groupby([t.date() for t in log.received_at])):
        batch = rows.to_dict("records")
        after = replay(table, batch, highest)
        valid = [replay({r["id"]: None}, [r], highest) != {r["id"]: None} for r in batch]
        highest += sum(ok for ok, r in zip(valid, batch) if r["method"] == "POST")
        found.append((day, len(after.keys() - table), sum(after[i] != table[i] for i in after.keys() & table),
                      len(table.keys() - after), valid.count(False), len(after)))
        table = after
    return found, table


def test_daily_batches_equal_a_replay(spark, data_dir, tmp_path, monkeypatch):
    root, out_dir = str(tmp_path / "in"), str(tmp_path / "out")
    for name, rows in (("customers", "true"), ("customer_requests", "received_at < '2024-01-13'")):
        table = spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet").where(rows)
        table.toPandas().to_parquet(f"{tmp_path}/{name}.parquet")
        table.write.parquet(f"{root}/{name}.parquet")
    want, table = slow_batches(str(tmp_path))
    assert len(want) == 12
    apply, calls = P.apply_request_batch, []

    def stopping(*args, **kwargs):
        calls.append(kwargs["batch_id"])
        if len(calls) == 8:
            raise OSError("stopped")
        return apply(*args, **kwargs)
    monkeypatch.setattr(P, "apply_request_batch", stopping)
    with pytest.raises(OSError):
        P.customer_daily_batches(spark, root, out=out_dir, part_ids=100)
    got = P.customer_daily_batches(spark, root, out=out_dir, part_ids=100).orderBy("day").collect()
    assert [tuple(r) for r in got] == want
    assert len(calls) == len(want) + 1  # only the stopped batch ran again
    stored = PartedTable(spark, f"{out_dir}/table", width=100).read().collect()
    assert {r.id: tuple(r)[1:] for r in stored} == table
