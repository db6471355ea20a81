"""Streaming jobs equal their batch results, over several batches and a restart."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from sql_compare import assert_matches

from opsframe.plans import expected_sql
from opsframe.plans import streams as S


def _split_table(src_root, name, order_by, parts, dest_root, upto):
    """Write the first ``upto`` of ``parts`` slices of a table as separate files."""
    df = pd.read_parquet(f"{src_root}/{name}.parquet").sort_values(order_by, kind="stable")
    folder = f"{dest_root}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    size = -(-len(df) // parts)
    for i in range(upto):
        path = f"{folder}/part-{i:03d}.parquet"
        if not os.path.exists(path):
            df.iloc[i * size:(i + 1) * size].to_parquet(path, index=False)


def _copy_small_tables(src_root, dest_root, names):
    for n in names:
        pd.read_parquet(f"{src_root}/{n}.parquet").to_parquet(f"{dest_root}/{n}.parquet",
                                                              index=False)


def test_customer_stream_resumes_without_losing_or_repeating(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.01"
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(root)
    _copy_small_tables(src, root, ["customers"])
    _split_table(src, "customer_requests", "seq", 4, root, 1)
    S.customer_request_stream(spark, root, out=out, max_files_per_trigger=1)
    _split_table(src, "customer_requests", "seq", 4, root, 4)
    result = S.customer_request_stream(spark, root, out=out, max_files_per_trigger=1)
    assert_matches(result, src, expected_sql("customer_apply_requests"))


def test_requests_at_or_below_the_applied_seq_are_kept_aside(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F
    from opsframe.plans.customers import apply_request_batch, create_table
    from opsframe.sources.snapshots import SnapshotTable
    src = f"{data_dir}/sf0.001"
    requests = spark.read.parquet(f"{src}/customer_requests.parquet")
    table = SnapshotTable(spark, str(tmp_path / "t"))
    create_table(table, spark.read.parquet(f"{src}/customers.parquet"))
    q = str(tmp_path / "q")
    apply_request_batch(table, requests.where(F.col("seq") <= 100), q, batch_id=0)
    before = sorted(map(tuple, table.read().collect()))
    apply_request_batch(table, requests.where(F.col("seq") <= 100), q, batch_id=1)
    assert sorted(map(tuple, table.read().collect())) == before
    skipped = spark.read.parquet(f"{q}_skipped")
    assert skipped.select("seq").distinct().count() == requests.where("seq <= 100").select(
        "seq").distinct().count()


def test_a_batch_that_failed_sets_requests_apart_once(spark, data_dir, tmp_path, monkeypatch):
    from opsframe.plans.customers import apply_request_batch, create_table, invalid_requests, requests_apart
    from opsframe.sources.snapshots import SnapshotTable
    src = f"{data_dir}/sf0.01"
    requests = spark.read.parquet(f"{src}/customer_requests.parquet")
    table = SnapshotTable(spark, str(tmp_path / "t"))
    create_table(table, spark.read.parquet(f"{src}/customers.parquet"))

    def lost(*args, **kwargs):
        raise OSError("lost before the commit")
    with monkeypatch.context() as patched:
        patched.setattr(table, "commit", lost)
        with pytest.raises(OSError):
            apply_request_batch(table, requests)
    apply_request_batch(table, requests)
    apart = sorted(r.seq for r in requests_apart(table, f"{table.path}/_quarantine").collect())
    assert apart and apart == sorted(r.seq for r in invalid_requests(requests).collect())


def test_snapshot_table_removes_only_its_own_superseded_folders(spark, tmp_path):
    from opsframe.sources.snapshots import SnapshotTable
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    first = SnapshotTable(spark, path)
    first.commit(df)
    older = first.latest_commit()["folder"]
    table = SnapshotTable(spark, path)
    for _ in range(4):
        table.commit(df)
    assert len([p for p in (tmp_path / "t").iterdir() if p.name.startswith("v")]) == 5  # nothing goes unasked
    table.remove_superseded(keep=2)
    folders = sorted(p.name for p in (tmp_path / "t").iterdir() if p.name.startswith("v"))
    assert older in folders  # written by another run: kept
    assert len(folders) == 3 and table.latest_commit()["version"] == 5
    assert sorted(map(tuple, table.read().collect())) == [(1, "a")]


def test_stream_table_accepts_file_uris(spark, data_dir, tmp_path):
    from opsframe.sources.tables import stream_table
    root = str(tmp_path)
    _split_table(f"{data_dir}/sf0.001", "log_records", "shipped_at", 2, root, 2)
    stream = stream_table(spark, f"file://{root}", "log_records")
    q = (stream.writeStream.format("memory").queryName("uri_stream")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    n = spark.table("uri_stream").count()
    assert n == spark.read.parquet(f"{data_dir}/sf0.001/log_records.parquet").count()
