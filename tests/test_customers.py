from __future__ import annotations

import pytest

from opsframe.plans import customers as C

JOBS = [
    "customer_list", "customer_table_create", "customer_request_validate",
    "customer_request_quarantine", "customer_insert_rows", "customer_update_rows",
    "customer_delete_rows", "customer_lookup", "customer_apply_requests",
    "customer_snapshot_diff", "customer_segment_counts", "late_request_counts",
    "hot_customer_ids_topk", "customer_country_variants",
]


def test_table_create_leaves_an_existing_table_untouched(spark, data_dir, out_dir):
    from pyspark.sql import functions as F
    from opsframe.sources.snapshots import SnapshotTable
    root = f"{data_dir}/sf0.001"
    first = sorted(map(tuple, C.customer_table_create(spark, root, out=out_dir).collect()))
    table = SnapshotTable(spark, out_dir)
    version = table.latest_commit()["version"]
    assert table.meta()["high_water_mark"] == spark.read.parquet(
        f"{root}/customers.parquet").agg(F.max("id")).first()[0]
    again = sorted(map(tuple, C.customer_table_create(spark, root, out=out_dir).collect()))
    assert again == first and SnapshotTable(spark, out_dir).latest_commit()["version"] == version


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_names_estimate_within_five_percent(spark, data_dir, dataset):
    import pandas as pd
    root = f"{data_dir}/{dataset}"
    c = pd.read_parquet(f"{root}/customers.parquet")
    exact = c.groupby("country_of_residence", dropna=False).name.nunique()
    got = {r.country_of_residence: r.names_estimate
           for r in C.customer_names_distinct_approx(spark, root).collect()}
    assert len(got) == len(exact)
    for country, n in exact.items():
        key = None if pd.isna(country) else country
        assert abs(got[key] - n) <= 0.05 * n
