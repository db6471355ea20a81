"""Reports of calls that never ended in runs gone silent, corrected as records arrive.

A run is silent when its latest record is more than an hour older than the
latest of all. The clock is that of the records, so a stream that is read again
after a stop gives the same reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.operators.logs import RUN
from opsframe.sources.parts import PartedTable
from opsframe.sources.snapshots import SnapshotTable

REPORT_SCHEMA = "job string, run_ts timestamp_ntz, fn string, open_calls bigint, last_ts timestamp_ntz"


class StuckCalls:
    """Open calls of all runs, in parts by the day a run began, and the reports drawn from them.

    A batch writes only the days of its own runs. It looks again at these runs and at
    those which the clock has made silent since the last batch; other reports stand.
    Every batch publishes a version of the reports, so alerts can follow what came and went.
    """

    def __init__(self, spark: SparkSession, path: str, silence: dt.timedelta = dt.timedelta(hours=1)):
        self.calls = PartedTable(spark, f"{path}/calls", key="day", width=1)
        self.reports = SnapshotTable(spark, f"{path}/reports")
        self.spark, self.silence = spark, silence

    def read(self) -> DataFrame:
        return self.reports.read() if self.reports.exists() else self.spark.createDataFrame([], REPORT_SCHEMA)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the new figures of runs and functions; a batch that comes again changes nothing."""
        if batch_id <= self.reports.meta().get("last_batch_id", -1):
            return
        batch = batch.withColumn("day", F.unix_date(F.col("run_ts").cast("date"))).persist()
        # A stop can fall between the two tables' versions.
        if batch_id > self.calls.meta().get("last_batch_id", -1):
            self._store(batch, batch_id)
        self._report(batch.select(*RUN, "day"), batch_id)
        batch.unpersist()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy("day").agg(F.max("last_ts").alias("last")).collect()
        known = self.calls.meta().get("clock")
        times = [r["last"] for r in days] + ([dt.datetime.fromisoformat(known)] if known else [])
        meta = {"last_batch_id": batch_id, "clock": max(times).isoformat() if times else None}
        if not self.calls.exists():
            self.calls.commit(batch, meta, sort_by=RUN)
            return
        parts = [r["day"] for r in days]
        others = self.calls.read(parts).join(batch.select(*RUN, "fn"), [*RUN, "fn"], "left_anti")
        self.calls.commit(others.unionByName(batch), meta, sort_by=RUN, parts=parts)

    def _report(self, touched: DataFrame, batch_id: int) -> None:
        clock, before = self.calls.meta()["clock"], self.reports.meta().get("clock")
        limit, reached = (F.lit(t).cast("timestamp_ntz") - F.lit(self.silence) for t in (clock, before))
        turned_silent = self.calls.read().where(F.col("last_ts") < limit)
        if before:
            turned_silent = turned_silent.where(F.col("last_ts") >= reached)
        runs = touched.union(turned_silent.select(*RUN, "day")).distinct().checkpoint()
        figures = self.calls.around(runs)[0].join(runs.select(*RUN), RUN, "left_semi")
        silent = figures.groupBy(*RUN).agg(F.max("last_ts").alias("last_ts")).where(F.col("last_ts") < limit)
        found = figures.where("fn != '' and open_calls > 0").drop("last_ts").join(silent, RUN).select(
            *RUN, "fn", "open_calls", "last_ts")
        standing = self.read().join(runs, RUN, "left_anti")
        self.reports.commit(standing.unionByName(found), {"last_batch_id": batch_id, "clock": clock}, sort_by=RUN)
