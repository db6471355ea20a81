"""Streams whose records arrive late: stored results are corrected, whatever the order and the batches."""

import datetime as dt
import random

import pytest
from sql_compare import assert_matches

from opsframe.operators import customers as C
from opsframe.operators.logs import RUN
from opsframe.plans import customers as P
from opsframe.plans import expected_sql
from opsframe.plans import streams as S
from opsframe.sources.parts import PartedTable
from opsframe.streaming.stuck import StuckCalls


@pytest.mark.parametrize("seed", [1, 2])
def test_late_updates_and_deletes_leave_the_table_of_requests_in_order(spark, data_dir, out_dir, seed):
    src, rng = f"{data_dir}/sf0.001", random.Random(seed)
    customers = spark.read.parquet(f"{src}/customers.parquet")
    log = spark.read.parquet(f"{src}/customer_requests.parquet")
    rows = log.distinct().collect()
    # A third of the updates and deletes come up to the whole log later.
    arrival = {r.seq: r.seq + (rng.randrange(len(rows)) if r.method in ("PUT", "DELETE") and rng.random() < 0.3 else 0)
               for r in rows}
    rows.sort(key=lambda r: arrival[r.seq])
    for i in range(3):
        batch = rows[i * len(rows) // 3:(i + 1) * len(rows) // 3]
        again = [r for r in rows[:len(rows) // 3] if i and r.seq % 7 == 0]  # delivered a second time
        spark.createDataFrame(batch + again, log.schema).coalesce(1).write.mode("append").parquet(f"{out_dir}/in")
        stream = spark.readStream.schema(log.schema).parquet(f"{out_dir}/in")
        found = S.keep_customers_current(customers, stream, f"{out_dir}/out", part_ids=50)
    assert_matches(found, src, expected_sql("customer_apply_requests"))
    table = PartedTable(spark, f"{out_dir}/out/table", width=50)
    apart = {r.seq for r in P.requests_apart(table, f"{out_dir}/out/quarantine").collect()}
    assert apart == {r.seq for r in P.invalid_requests(log).collect()}


def test_what_a_late_request_changes(spark):
    row = lambda name: (name, "A", "B", "s")
    rows = spark.createDataFrame([(1, *row("old"), 10, 30), (2, *row("old"), 10, 10)],
                                 "id long, name string, country_of_birth string, country_of_residence string, "
                                 "segment string, born_seq long, set_seq long")
    schema = "method string, id long, seq long, name string, country_of_birth string, " \
             "country_of_residence string, segment string"

    def after(*requests):
        valid = spark.createDataFrame([(m, i, s, *row("new")) for m, i, s in requests], schema)
        return {r.id: (r.name, r.set_seq) for r in C.merge_requests(rows, valid, C.inserted_rows(valid, 2)).collect()}

    assert after(("PUT", 1, 20), ("PUT", 2, 20)) == {1: ("old", 30), 2: ("new", 20)}
    assert after(("DELETE", 1, 20), ("DELETE", 2, 5)) == {2: ("old", 10)}
    assert after(("PUT", 2, 5), ("PUT", 9, 50), ("DELETE", 9, 50)) == {1: ("old", 30), 2: ("old", 10)}
    assert after(("PUT", 3, 40), ("POST", None, 41))[3] == ("new", 41)


def test_reports_come_and_go(spark, out_dir):
    day = dt.datetime(2024, 1, 1)
    at = lambda minutes: day + dt.timedelta(minutes=minutes)
    schema = "job string, run_ts timestamp_ntz, fn string, open_calls long, last_ts timestamp_ntz"
    stuck = StuckCalls(spark, out_dir)
    batches = [
        ([("a", at(0), "load", 1, at(1)), ("b", at(0), "load", 1, at(5))], set()),
        # The clock moves on: both are silent, but b has a later record of another kind.
        ([("c", at(70), "", 0, at(70)), ("b", at(0), "", 0, at(20))], {("a", "load", 1, at(1))}),
        ([("c", at(70), "", 0, at(81))], {("a", "load", 1, at(1)), ("b", "load", 1, at(20))}),
        # The call's end arrives late, and another one's start.
        ([("a", at(0), "load", 0, at(2)), ("b", at(0), "save", 2, at(6))],
         {("b", "load", 1, at(20)), ("b", "save", 2, at(20))}),
    ]
    for number, (rows, want) in enumerate(batches):
        stuck.update(spark.createDataFrame(rows, schema), number)
        assert {(r.job, r.fn, r.open_calls, r.last_ts) for r in stuck.read().collect()} == want
    version = stuck.reports.latest_commit()["version"]
    again = StuckCalls(spark, out_dir)
    again.update(spark.createDataFrame(batches[-1][0], schema), len(batches) - 1)
    assert again.reports.latest_commit()["version"] == version and again.read().select(*RUN).count() == 2
