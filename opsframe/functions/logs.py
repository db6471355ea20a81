"""Column expressions for job log records.

A log line is ``yyyy-MM-dd HH:mm:ss | LEVEL | message``. Calls wrapped by the
timing decorator log ``Starting f...`` and then either
``Finished f, took 1.234 seconds`` (three decimals),
``Finished f in 1.23 seconds`` (two decimals) or ``Error in f: <text>``.
Ordinary messages reuse these words, so every pattern is anchored to the
whole message.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severities kept by a logger set to INFO, in increasing order.
INFO_OR_ABOVE = ["INFO", "WARNING", "ERROR", "CRITICAL"]
ERROR_LEVELS = ["ERROR", "CRITICAL"]

LINE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
RUN_ID_FORMAT = "yyyyMMdd_HHmmss"

_FN = r"[\p{L}\p{Nd}_]+"
# Whole-message patterns; \z anchors at the true end, so a trailing newline
# does not turn a continued message into a call end.
CALL_START = rf"^Starting ({_FN})\.\.\.\z"
CALL_SUCCESS = rf"^Finished ({_FN})(?:, took| in) ([0-9]+\.[0-9]+) seconds\z"
CALL_FAILURE = rf"^Error in ({_FN}): "

SECONDS_TYPE = "decimal(18,3)"


def is_call_start(message: Column) -> Column:
    return message.rlike(CALL_START)


def is_call_success(message: Column) -> Column:
    return message.rlike(CALL_SUCCESS)


def is_call_failure(message: Column) -> Column:
    return message.rlike(CALL_FAILURE)


def is_call_end(message: Column) -> Column:
    return is_call_success(message) | is_call_failure(message)


def call_function(message: Column) -> Column:
    """Name of the function a start or end line refers to, else null."""
    return (F.when(is_call_start(message), F.regexp_extract(message, CALL_START, 1))
            .when(is_call_success(message), F.regexp_extract(message, CALL_SUCCESS, 1))
            .when(is_call_failure(message), F.regexp_extract(message, CALL_FAILURE, 1)))


def call_seconds(message: Column) -> Column:
    """Reported duration of a successful call as an exact decimal, else null."""
    return F.when(
        is_call_success(message),
        F.regexp_extract(message, CALL_SUCCESS, 2).try_cast(SECONDS_TYPE))


def job_dir(job: Column) -> Column:
    """Folder a job's logs are filed under.

    Keeps Unicode letters, numbers, '-' and '_', trims, and falls back to
    'default' when nothing is left.
    """
    kept = F.trim(F.regexp_replace(job, r"[^\p{L}\p{N}_-]", ""))
    return F.when(kept == "", F.lit("default")).otherwise(kept)


def run_id(run_ts: Column) -> Column:
    return F.date_format(run_ts, RUN_ID_FORMAT)


def line_text(ts: Column, level: Column, message: Column) -> Column:
    """The text a record takes in a log file, without its newline."""
    return F.concat_ws(" | ", F.date_format(ts, LINE_TIME_FORMAT), level, message)
