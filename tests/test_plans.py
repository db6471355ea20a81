"""The physical plans keep the properties the jobs were designed for."""

from __future__ import annotations

import contextlib
import io


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_request_replay_reads_the_checkpointed_requests(spark, tiny):
    from opsframe.plans import customers as C
    plan = formatted_plan(C.customer_snapshot_diff(spark, tiny))
    locations = [ln for ln in plan.splitlines() if ln.startswith("Location:")]
    assert len(locations) == 1 and "customers.parquet" in locations[0]
    assert "Scan ExistingRDD" in plan  # the validated requests, computed once


def test_task_prompts_join_by_broadcast(spark, tiny):
    from opsframe.plans import inference as I
    plan = formatted_plan(I.multi_image_requests(spark, tiny))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_sequential_scans_stream_partitions_instead_of_gathering_groups(spark, tiny):
    from opsframe.operators.logs import RUN, line_records
    from opsframe.operators.rotation import assign_segments
    from opsframe.plans import inference as I
    lines = line_records(spark.read.parquet(f"{tiny}/log_records.parquet"))
    for df in (I.token_acquisitions(spark, tiny), assign_segments(lines, 256, RUN, ["line_no"])):
        plan = formatted_plan(df)
        assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan
