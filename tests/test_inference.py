from __future__ import annotations

import json

import pytest
from sql_compare import assert_matches

from opsframe.plans import inference as I
from opsframe.plans import expected_sql

JOBS = {
    "image_scan_base64": (), "prompt_assign": (), "image_task_unmatched": (),
    "single_image_requests": ("request",), "multi_image_requests": ("request",),
    "image_group_integrity": (), "empty_image_report": (), "latest_model_answer": (),
    "pending_inference_requests": (), "inference_latency_by_task": (),
    "token_usage_daily": (), "request_retry_summary": (), "token_acquisitions": (),
    "site_inspection_summary": (),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, name, dataset):
    root = f"{data_dir}/{dataset}"
    assert_matches(getattr(I, name)(spark, root), root, expected_sql(name), JOBS[name])


def test_request_shape(spark, tiny):
    row = I.multi_image_requests(spark, tiny).orderBy("group_id").first()
    req = json.loads(row["request"])
    assert req["domainName"] == "GenerativeAI" and req["modelName"] == "gpt-4o"
    payload = req["modelPayload"]
    assert (payload["temperature"], payload["top_p"], payload["max_tokens"]) == (0.5, 0.95, 3000)
    system, user = payload["messages"]
    assert system["role"] == "system" and isinstance(system["content"], str)
    parts = user["content"]
    assert all(set(p) == {"image"} for p in parts[:-1]) and len(parts) - 1 == row["image_count"]
    assert parts[-1]["type"] == "text" and set(parts[-1]) == {"type", "text"}


def test_base64_has_no_line_breaks_around_76_characters(spark):
    import base64
    from opsframe.functions.text import base64_text
    from pyspark.sql import functions as F
    for n in (0, 1, 56, 57, 58, 200):
        data = bytes(range(256))[:n] if n <= 256 else b"x" * n
        got = spark.range(1).select(base64_text(F.lit(data)).alias("b")).first()["b"]
        assert got == base64.b64encode(data).decode()


def test_token_fetches_carry_over_between_batches():
    import numpy as np
    from opsframe.operators.inference import token_fetch_times
    hour = 3_600_000_000
    times = np.array([0, 10, hour - 1, hour, hour + 5, 3 * hour, 3 * hour + 1], dtype=np.int64)
    assert token_fetch_times(times, hour, None).tolist() == [0, 3, 5]
    # Split anywhere, carrying the expiry of the current token, gives the same fetches.
    for cut in range(1, len(times)):
        first = token_fetch_times(times[:cut], hour, None)
        due = int(times[first[-1]]) + hour
        rest = token_fetch_times(times[cut:], hour, due) + cut
        assert first.tolist() + rest.tolist() == [0, 3, 5]


def test_token_acquisitions_across_tiny_batches(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    want = {tuple(r) for r in I.token_acquisitions(spark, root).collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {tuple(r) for r in I.token_acquisitions(spark, root).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_latency_quantiles_within_one_percent_of_rank(spark, data_dir, dataset):
    import numpy as np
    import pandas as pd
    root = f"{data_dir}/{dataset}"
    r = pd.read_parquet(f"{root}/model_responses.parquet").drop_duplicates("response_id")
    ok = r[(r.status == 200) & r.latency_ms.notna()]
    for row in I.inference_latency_quantiles_approx(spark, root).collect():
        v = np.sort(ok[ok.task == row.task].latency_ms.to_numpy())
        assert row.n == len(v)
        for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = np.nonzero(v == got)[0] + 1
            assert any(abs(k - q * len(v)) <= 0.01 * len(v) + 1 for k in ranks)
