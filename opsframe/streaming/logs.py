"""Log figures kept current while records stream in.

Records may arrive late and more than once. Copies are removed by streaming
deduplication on the record key before any counting, and no record is
dropped for lateness unless a watermark is asked for: without one, the
deduplication state holds every record key seen, so at large scale the
RocksDB state store provider should be configured. A watermark on
``run_ts`` (``max_run_age``) bounds that state but must exceed the longest
time a run's records can keep arriving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.functions import logs as L
from opsframe.operators import logs as O


def _distinct(records: DataFrame, max_run_age: str | None) -> DataFrame:
    if max_run_age:
        records = (records.withColumn("run_ts", F.col("run_ts").cast("timestamp"))
                   .withWatermark("run_ts", max_run_age))
        return (records.dropDuplicates(O.RECORD_KEY)
                .withColumn("run_ts", F.col("run_ts").cast("timestamp_ntz")))
    return records.dropDuplicates(O.RECORD_KEY)


def run_outcomes(records: DataFrame, max_run_age: str | None = None) -> DataFrame:
    """Streaming form of the run outcome: same columns, updated per batch."""
    r = O.with_call_fields(_distinct(records, max_run_age))
    is_end = F.col("call").isin("success", "failure")
    last_end_ok = F.max_by(F.col("call") == "success", F.when(is_end, F.col("line_no")))
    return (r.groupBy(*O.RUN)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.coalesce(is_end, F.lit(False))).alias("ended_calls"),
                 F.coalesce(last_end_ok, F.lit(False)).alias("succeeded")))


def call_timings(records: DataFrame, max_run_age: str | None = None) -> DataFrame:
    """Streaming call counts and reported seconds per job and function.

    Only call starts and ends are deduplicated, which keeps the state small.
    """
    calls = O.with_call_fields(records).where(F.col("fn").isNotNull())
    calls = _distinct(calls, max_run_age)
    return (calls.groupBy("job", "fn")
            .agg(F.count_if(F.col("call") == "start").alias("starts"),
                 F.count_if(F.col("call") == "success").alias("finished"),
                 F.count_if(F.col("call") == "failure").alias("errors"),
                 F.sum("seconds").cast(L.SECONDS_TYPE).alias("total_seconds"),
                 F.max("seconds").cast(L.SECONDS_TYPE).alias("max_seconds")))


def open_calls(records: DataFrame, max_run_age: str | None = None) -> DataFrame:
    """Per run and function, calls started less calls ended, and the time of the latest record.

    Records that are no call count under an empty function name, as they show that the run is alive.
    """
    r = O.with_call_fields(_distinct(records.select(*O.RECORD_KEY, "ts", "message"), max_run_age))
    step = F.when(F.col("call") == "start", 1).when(F.col("fn").isNotNull(), -1).otherwise(0)
    return (r.groupBy(*O.RUN, F.coalesce("fn", F.lit("")).alias("fn"))
            .agg(F.sum(step).alias("open_calls"), F.max("ts").alias("last_ts")))


def error_counts(records: DataFrame, window: str = "10 minutes",
                 max_run_age: str | None = None) -> DataFrame:
    """ERROR and CRITICAL records per job in tumbling event-time windows."""
    errors = _distinct(records.where(F.col("level").isin(*L.ERROR_LEVELS)), max_run_age)
    return (errors.groupBy("job", F.window("ts", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("errors"))
            .select("job", F.col("w.start").alias("window_start"), "errors"))
