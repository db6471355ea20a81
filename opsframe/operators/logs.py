"""Job log records as tables: outcomes, timings, layout and retention.

A run is one execution of a job, keyed by ``(job, run_ts)``; ``line_no``
numbers its records from 1. Records are shipped at least once, so a record
may arrive several times; :func:`distinct_records` keeps one copy. Copies are
collapsed by an aggregation keyed on the whole record key, which Spark
combines before the shuffle, and run-level figures are computed by a second,
partially aggregated grouping, so even a run holding a large share of all
records is never gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions import logs as L

RUN = ["job", "run_ts"]
RECORD_KEY = ["job", "run_ts", "line_no"]


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (job, run_ts, line_no); repeated deliveries are identical.

    Copies are equal in every column, so only the record key and ``columns``
    (all columns when omitted) are kept and whole rows are made distinct:
    every column is then a grouping key and Spark aggregates by hashing
    instead of sorting.
    """
    if columns is not None:
        records = records.select(*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY])
    return records.distinct()


def at_or_above_info(records: DataFrame) -> DataFrame:
    return records.where(F.col("level").isin(*L.INFO_OR_ABOVE))


def with_call_fields(records: DataFrame) -> DataFrame:
    """Add ``call`` ('start', 'success', 'failure' or null), ``fn`` and ``seconds``."""
    m = F.col("message")
    call = (F.when(L.is_call_start(m), "start").when(L.is_call_success(m), "success")
            .when(L.is_call_failure(m), "failure"))
    return (records.withColumn("call", call)
            .withColumn("fn", L.call_function(m))
            .withColumn("seconds", L.call_seconds(m)))


def run_outcomes(records: DataFrame) -> DataFrame:
    """Per run: lines, ended calls, and whether the last call to end succeeded.

    A run with no ended call failed; an ERROR line that is not a call end
    does not decide anything.
    """
    r = distinct_records(with_call_fields(records), ["call"])
    is_end = F.col("call").isin("success", "failure")
    last_end_ok = F.max_by(F.col("call") == "success", F.when(is_end, F.col("line_no")))
    return (r.groupBy(*RUN)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.coalesce(is_end, F.lit(False))).alias("ended_calls"),
                 F.coalesce(last_end_ok, F.lit(False)).alias("succeeded")))


def outages(records: DataFrame) -> DataFrame:
    """Each unbroken series of failed runs of a job, with its recovery and the error of its first run.

    Failed runs belong together if the same run ended their outage. That run is
    looked for month by month, and months pass on their first success, so no task
    sorts all runs of a job.
    """
    calls = with_call_fields(records)
    error = F.when(F.col("call") == "failure", F.regexp_replace("message", L.CALL_FAILURE, ""))
    ends = distinct_records(calls.withColumn("error", error).withColumn("fn", F.when(error.isNotNull(), F.col("fn"))),
                            ["call", "fn", "error"])
    at_end = F.when(F.col("call").isin("success", "failure"), F.col("line_no"))
    runs = ends.groupBy(*RUN).agg(F.max_by(F.struct("call", "fn", "error"), at_end).alias("last")).select(
        *RUN, "last", F.trunc("run_ts", "month").alias("month"),
        F.when(F.col("last.call") == "success", F.col("run_ts")).alias("success_ts"))
    to_come = Window.partitionBy("job", "month").orderBy("run_ts").rowsBetween(0, Window.unboundedFollowing)
    months = Window.partitionBy("job").orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    later = runs.groupBy("job", "month").agg(F.min("success_ts").alias("first")).select(
        "job", "month", F.min("first").over(months).alias("later"))
    failed = runs.withColumn("next", F.min("success_ts").over(to_come)).where("success_ts is null").join(
        later, ["job", "month"])
    return failed.groupBy("job", F.coalesce("next", "later").alias("recovered_at")).agg(
        F.min("run_ts").alias("first_run"), F.max("run_ts").alias("last_run"),
        F.count("*").alias("failed_runs"), F.min_by("last", "run_ts").alias("first")).select(
        "job", "first_run", "last_run", "failed_runs", "recovered_at", "first.fn", "first.error")


def call_timings(records: DataFrame) -> DataFrame:
    """Per (job, fn): starts, successful and failed ends, total and max seconds."""
    calls = with_call_fields(records).where(F.col("fn").isNotNull())
    r = distinct_records(calls, ["fn", "call", "seconds"])
    return (r.groupBy("job", "fn")
            .agg(F.count_if(F.col("call") == "start").alias("starts"),
                 F.count_if(F.col("call") == "success").alias("finished"),
                 F.count_if(F.col("call") == "failure").alias("errors"),
                 F.sum("seconds").cast(L.SECONDS_TYPE).alias("total_seconds"),
                 F.max("seconds").cast(L.SECONDS_TYPE).alias("max_seconds")))


def successful_calls(records: DataFrame) -> DataFrame:
    """Successful call ends with their function and exact reported seconds."""
    calls = with_call_fields(records).where(F.col("call") == "success")
    return distinct_records(calls, ["fn", "seconds"])


def failure_rate_daily(outcomes: DataFrame) -> DataFrame:
    return (outcomes.groupBy("job", F.to_date("run_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(~F.col("succeeded")).alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("runs")))


def run_durations(records: DataFrame) -> DataFrame:
    r = distinct_records(records, ["ts"])
    return (r.groupBy(*RUN)
            .agg(F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .withColumn("duration_s",
                        F.expr("timestampdiff(SECOND, first_ts, last_ts)").cast("bigint")))


def retention_cutoff(as_of: dt.datetime, days: int) -> Column:
    return F.lit(as_of - dt.timedelta(seconds=days * 86_400)).cast("timestamp_ntz")


def run_retention(records: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Per run: its last record time and whether it is older than the retention."""
    last = records.groupBy(*RUN).agg(F.max("ts").alias("last_ts"))
    return last.withColumn("expired", F.col("last_ts") < retention_cutoff(as_of, days))


def late_records(records: DataFrame, late_after_s: int = 3600) -> DataFrame:
    r = distinct_records(records, ["ts", "shipped_at"])
    late = F.col("shipped_at") > F.col("ts") + F.expr(f"INTERVAL {late_after_s} SECONDS")
    return (r.groupBy("job", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late")))


FAILED_API_PREFIX = "Failed API call: "


def api_call_failures(records: DataFrame) -> DataFrame:
    """Failed API calls per job and the HTTP status that follows the prefix."""
    failed = records.where(F.col("message").startswith(FAILED_API_PREFIX))
    r = distinct_records(failed, ["message"])
    code = F.regexp_extract("message", r"^Failed API call: ([0-9]{3})", 1)
    return (r.groupBy("job", F.when(code != "", code.cast("int")).alias("code"))
            .agg(F.count(F.lit(1)).alias("failures")))


def written_records(records: DataFrame) -> DataFrame:
    """Records a log file receives: every level except DEBUG."""
    return records.where(F.col("level") != "DEBUG")


def line_records(records: DataFrame) -> DataFrame:
    """Distinct written records with their folder, run id and line text."""
    r = distinct_records(written_records(records), ["ts", "level", "message"])
    return r.select(*RUN, "line_no", L.job_dir(F.col("job")).alias("job_dir"),
                    L.run_id(F.col("run_ts")).alias("run_id"),
                    L.line_text(F.col("ts"), F.col("level"), F.col("message")).alias("line"))


def run_text(lines: DataFrame) -> DataFrame:
    """Each run's log text: its lines in line_no order joined by newlines."""
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (lines.groupBy(*RUN)
            .agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("text")))


def approx_quantiles(values: DataFrame, key: str, value: str, probs: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per ``key``: exact count ``n`` and approximate quantiles of ``value``.

    ``percentile_approx`` returns members of the set whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx(value, probs, accuracy)
    agg = values.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
