"""Streaming jobs: log figures and the customer table kept current from streams.

Each job reads its table's files as a stream, runs every available batch
(``availableNow``), and returns the table its sink published. Progress is
checkpointed under the output folder, so running the job again with the same
folder resumes after the last committed batch.

Without ``max_run_age`` no record is ever dropped for lateness, and the
deduplication state keeps every record key seen; on large logs configure the
RocksDB state store provider, or give ``max_run_age`` (longer than any run
keeps logging) to let state of finished runs expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.operators import customers as C
from opsframe.plans.customers import apply_request_batch, create_table, merge_request_batch
from opsframe.session import job_output_dir
from opsframe.sources.parts import PartedTable
from opsframe.sources.snapshots import SnapshotTable
from opsframe.sources.tables import read_table, stream_table
from opsframe.streaming import logs as S
from opsframe.streaming.sinks import upsert_sink
from opsframe.streaming.stuck import StuckCalls


def run_to_end(stream: DataFrame, sink, checkpoint: str, output_mode: str = "update") -> None:
    """Run every batch available now through ``sink`` and wait for the end."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _log_stream_job(spark: SparkSession, root: str, out: str | None, name: str, build,
                    keys: list[str], max_files_per_trigger: int | None,
                    max_run_age: str | None) -> DataFrame:
    out = out or job_output_dir(spark, name)
    records = stream_table(spark, root, "log_records", max_files_per_trigger)
    table = SnapshotTable(spark, f"{out}/table")
    run_to_end(build(records, max_run_age=max_run_age), upsert_sink(table, keys),
               f"{out}/checkpoint")
    if not table.exists():
        empty = build(read_table(spark, root, "log_records").limit(0))
        table.commit(empty, meta={})
    return table.read()


def stream_run_outcomes(spark: SparkSession, root: str, out: str | None = None,
                        max_files_per_trigger: int | None = None,
                        max_run_age: str | None = None) -> DataFrame:
    """Every run's outcome, kept current while log records stream in."""
    return _log_stream_job(spark, root, out, "stream_run_outcomes", S.run_outcomes,
                           ["job", "run_ts"], max_files_per_trigger, max_run_age)


def stream_call_timings(spark: SparkSession, root: str, out: str | None = None,
                        max_files_per_trigger: int | None = None,
                        max_run_age: str | None = None) -> DataFrame:
    """Call counts and reported seconds per job and function, from the log stream."""
    return _log_stream_job(spark, root, out, "stream_call_timings", S.call_timings,
                           ["job", "fn"], max_files_per_trigger, max_run_age)


def stream_error_counts(spark: SparkSession, root: str, out: str | None = None,
                        max_files_per_trigger: int | None = None,
                        max_run_age: str | None = None) -> DataFrame:
    """Error records per job in ten-minute windows of event time, from the log stream."""
    return _log_stream_job(spark, root, out, "stream_error_counts", S.error_counts,
                           ["job", "window_start"], max_files_per_trigger, max_run_age)


def customer_request_stream(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None, part_ids: int = 1_000_000) -> DataFrame:
    """Keep the customer table current from the request log read as a stream.

    Each batch is applied with the table's id high-water mark and last
    applied ``seq``; a batch id at or below the last committed one is skipped,
    so a restart neither loses nor repeats requests. Only parts of the table
    (``part_ids`` consecutive ids each) with changed rows are written.
    """
    out = out or job_output_dir(spark, "customer_request_stream")
    table = PartedTable(spark, f"{out}/table", width=part_ids)
    create_table(table, read_table(spark, root, "customers"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = table.meta().get("last_batch_id")
        if last is not None and batch_id <= last:
            return
        batch = batch.persist()
        apply_request_batch(table, batch, quarantine_path=f"{out}/quarantine",
                            batch_id=batch_id)
        batch.unpersist()

    requests = stream_table(spark, root, "customer_requests", max_files_per_trigger)
    run_to_end(requests, apply, f"{out}/checkpoint", output_mode="append")
    return table.read().select("id", "name", "country_of_birth", "country_of_residence",
                               "segment")


def keep_customers_current(customers: DataFrame, requests: DataFrame, out: str,
                           part_ids: int = 1_000_000) -> DataFrame:
    """Apply a stream of requests, of which updates and deletes may arrive long after later ones.

    ``customers`` is the table before any request. Called again with the same
    ``out``, it goes on after the last published batch. Invalid requests are in
    ``<out>/quarantine``.
    """
    table = PartedTable(customers.sparkSession, f"{out}/table", width=part_ids)
    if not table.exists():
        table.commit(C.born_before_requests(customers), meta={"high_water_mark": C.high_water_mark(customers)})

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.meta().get("last_batch_id", -1):
            merge_request_batch(table, batch, f"{out}/quarantine", batch_id)

    run_to_end(requests, apply, f"{out}/checkpoint", output_mode="append")
    return table.read().select(*C.TABLE_COLUMNS)


def stream_stuck_calls(spark: SparkSession, root: str, out: str | None = None,
                       max_files_per_trigger: int | None = None, max_run_age: str | None = None) -> DataFrame:
    """Calls that started but never ended in runs gone silent, reported while log records stream in."""
    out = out or job_output_dir(spark, "stream_stuck_calls")
    reports = StuckCalls(spark, out)
    records = stream_table(spark, root, "log_records", max_files_per_trigger)
    run_to_end(S.open_calls(records, max_run_age), reports.update, f"{out}/checkpoint")
    return reports.read()
