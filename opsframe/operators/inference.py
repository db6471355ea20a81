"""Captured images, inspection tasks and the model's responses.

Images are never decoded: their bytes travel as base64 text inside model
requests. An image is matched to an inspection task when its ``task`` equals
the task name exactly; a null task matches nothing. Rows repeated with the
same ``image_id`` or ``response_id`` are copies and count once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.functions.requests import ModelConfig, request_json
from opsframe.functions.text import base64_text

# Lifetime of an access token when the account does not state one.
DEFAULT_TOKEN_TTL_S = 3600

TASK_COLUMNS = ["task", "images_per_request", "system_content", "user_content"]


def distinct_images(images: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per image; rows repeated with the same image_id are full copies.

    Only ``image_id`` and ``columns`` (all when omitted) are kept, so the
    shuffle carries no column the caller does not use.
    """
    if columns is not None:
        images = images.select("image_id", *[c for c in columns if c != "image_id"])
    return images.distinct()


def distinct_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each response once; rows with the same response_id are full copies."""
    return responses.select("response_id", *columns).distinct()


IMAGE_COLUMNS = ["image_id", "group_id", "pos", "task", "content"]


def with_base64(images: DataFrame) -> DataFrame:
    return (images.withColumn("size_bytes", F.length("content").cast("bigint"))
            .withColumn("content_b64", base64_text(F.col("content"))))


def assign_prompts(images: DataFrame, tasks: DataFrame,
                   columns: list[str] | None = None) -> DataFrame:
    """Images joined to the prompts of their task; unmatched images drop out.

    The planner broadcasts the task table while its bytes allow it, and
    unmatched images go before repeated rows are removed, so they never reach
    the shuffle. Prompts are attached last and are not shuffled.
    """
    cols = columns or IMAGE_COLUMNS
    tasks = tasks.select(*TASK_COLUMNS)
    matched = images.select(*[c for c in cols if c != "task"], "task").join(
        tasks.select("task"), "task", "left_semi").distinct()
    return matched.join(tasks, "task")


def unmatched_images(images: DataFrame, tasks: DataFrame) -> DataFrame:
    """Images whose task is null ('no_task') or names no task ('unknown_task')."""
    left = distinct_images(images, ["group_id", "task"]).join(
        tasks.select("task"), "task", "left_anti")
    reason = F.when(F.col("task").isNull(), "no_task").otherwise("unknown_task")
    return left.select("image_id", "group_id", "task", reason.alias("reason"))


def single_image_requests(images: DataFrame, tasks: DataFrame,
                          config: ModelConfig = ModelConfig()) -> DataFrame:
    """One request per image whose task inspects one image at a time."""
    matched = assign_prompts(images, tasks).where(F.col("images_per_request") == 1)
    b64 = F.array(base64_text(F.col("content")))
    return matched.select("image_id", "task", "group_id",
                          request_json(b64, F.col("system_content"), F.col("user_content"),
                                       config).alias("request"))


def multi_image_requests(images: DataFrame, tasks: DataFrame,
                         config: ModelConfig = ModelConfig()) -> DataFrame:
    """One request per capture group and task, images in ascending pos then image_id.

    Only base64 text, position and id are gathered per group; the prompts
    are joined to the one row per group afterwards.
    """
    matched = assign_prompts(images, tasks).where(F.col("images_per_request") > 1)
    grouped = (matched.groupBy("group_id", "task")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "pos", "image_id", base64_text(F.col("content")).alias("b64")))).alias("imgs")))
    with_prompts = grouped.join(tasks.select(*TASK_COLUMNS), "task")
    b64 = F.transform("imgs", lambda x: x["b64"])
    return with_prompts.select(
        "group_id", "task", F.size("imgs").cast("int").alias("image_count"),
        request_json(b64, F.col("system_content"), F.col("user_content"), config)
        .alias("request"))


def group_integrity(images: DataFrame, tasks: DataFrame) -> DataFrame:
    """Capture groups that are not a complete, ordered set of their task's size."""
    imgs = distinct_images(images, ["group_id", "pos", "task"]).join(
        tasks.select("task", "images_per_request"), "task", "left")
    g = (imgs.groupBy("group_id")
         .agg(F.count(F.lit(1)).alias("images"),
              F.count_if(F.col("images_per_request").isNull()).alias("unmatched"),
              F.min("task").alias("min_task"), F.max("task").alias("max_task"),
              F.max("images_per_request").alias("ipr"),
              F.count_distinct("pos").alias("distinct_pos"),
              F.min("pos").alias("min_pos"), F.max("pos").alias("max_pos")))
    expected = F.when((F.col("unmatched") == 0) & (F.col("min_task") == F.col("max_task")),
                      F.col("ipr"))
    ordered = ((F.col("distinct_pos") == F.col("images")) & (F.col("min_pos") == 1)
               & (F.col("max_pos") == F.col("images")))
    problem = (F.when(F.col("expected").isNull(), "no_task")
               .when(F.col("images") != F.col("expected"), "size_mismatch")
               .when(~F.coalesce(ordered, F.lit(False)), "bad_positions"))
    return (g.withColumn("expected", expected)
            .select("group_id", F.col("images").cast("bigint").alias("images"),
                    F.col("expected").cast("int").alias("expected"), problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def empty_images(images: DataFrame) -> DataFrame:
    empty = images.where(F.length("content") == 0)
    return distinct_images(empty, ["group_id", "path"])


def parsed_successes(responses: DataFrame) -> DataFrame:
    """Distinct status-200 responses with valid JSON, answer fields extracted."""
    doc = F.try_parse_json("body")
    ok = responses.where(F.col("status") == 200).withColumn("_doc", doc)
    ok = ok.where(F.col("_doc").isNotNull())
    return (ok.withColumn("answer", F.try_variant_get("_doc", "$.choices[0].message.content",
                                                      "string"))
            .withColumn("finish_reason", F.try_variant_get("_doc", "$.choices[0].finish_reason",
                                                           "string"))
            .withColumn("prompt_tokens", F.try_variant_get("_doc", "$.usage.prompt_tokens",
                                                           "bigint"))
            .withColumn("completion_tokens",
                        F.try_variant_get("_doc", "$.usage.completion_tokens", "bigint"))
            .withColumn("total_tokens", F.try_variant_get("_doc", "$.usage.total_tokens",
                                                          "bigint"))
            # Bodies are parsed where they are read; copies go afterwards.
            .select("response_id", "group_id", "task", "account_id", "sent_at", "answer", "finish_reason",
                    "prompt_tokens", "completion_tokens", "total_tokens").distinct())


def latest_answers(responses: DataFrame) -> DataFrame:
    """Per (group, task): the answer of the latest successful response."""
    ok = parsed_successes(responses)
    pick = F.struct("response_id", "sent_at", "answer", "finish_reason", "total_tokens")
    latest = (ok.groupBy("group_id", "task")
              .agg(F.max_by(pick, F.struct("sent_at", "response_id")).alias("r")))
    return latest.select("group_id", "task", "r.response_id", "r.sent_at", "r.answer",
                         "r.finish_reason", "r.total_tokens")


def pending_requests(images: DataFrame, tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """(group, task) pairs of matched images still lacking a status-200 response."""
    candidates = assign_prompts(images, tasks, ["group_id", "task"]).select(
        "group_id", "task").distinct()
    tried = (distinct_responses(responses, "group_id", "task", "status").groupBy("group_id", "task")
             .agg(F.count(F.lit(1)).alias("attempts"),
                  F.bool_or(F.col("status") == 200).alias("answered")))
    joined = candidates.join(tried, ["group_id", "task"], "left")
    return (joined.where(~F.coalesce(F.col("answered"), F.lit(False)))
            .select("group_id", "task",
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")))


def latency_by_task(responses: DataFrame) -> DataFrame:
    r = distinct_responses(responses, "task", "status", "latency_ms")
    ok = F.col("status") == 200
    ok_latency = F.when(ok, F.col("latency_ms"))
    return (r.groupBy("task")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.coalesce(ok, F.lit(False))).alias("ok"),
                 F.avg(ok_latency).alias("mean_latency_ms"),
                 F.max(ok_latency).alias("max_latency_ms"))
            .withColumn("failed", F.col("calls") - F.col("ok"))
            .select("task", "calls", "ok", "failed", "mean_latency_ms", "max_latency_ms"))


def token_usage_daily(responses: DataFrame) -> DataFrame:
    ok = parsed_successes(responses)
    return (ok.groupBy("account_id", F.to_date("sent_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("prompt_tokens").alias("prompt_tokens"),
                 F.sum("completion_tokens").alias("completion_tokens"),
                 F.sum("total_tokens").alias("total_tokens")))


def retry_summary(responses: DataFrame) -> DataFrame:
    r = distinct_responses(responses, "group_id", "task", "status", "sent_at")
    s = F.col("status")
    return (r.groupBy("group_id", "task")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(s.isNull()).alias("timeouts"),
                 F.count_if(s == 429).alias("rate_limited"),
                 F.count_if(s >= 500).alias("server_errors"),
                 F.coalesce(F.bool_or(s == 200), F.lit(False)).alias("succeeded"),
                 F.min("sent_at").alias("first_sent_at"),
                 F.max("sent_at").alias("last_sent_at")))


def token_fetch_times(times_us: np.ndarray, ttl_us: int, due_us: int | None) -> np.ndarray:
    """Indexes of the calls that fetch a token, calls given as sorted times.

    ``due_us`` is when the token held before these calls expires (None when
    there is none). Each fetch is the first call at or after the previous
    fetch plus ``ttl_us``; jumping with a binary search makes the work grow
    with the number of tokens, not of calls.
    """
    fetches = []
    i = 0 if due_us is None else int(np.searchsorted(times_us, due_us, side="left"))
    while i < len(times_us):
        fetches.append(i)
        i = int(np.searchsorted(times_us, times_us[i] + ttl_us, side="left"))
    return np.asarray(fetches, dtype=np.int64)


def token_acquisitions(responses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Tokens each service account fetches when a token is reused until it expires.

    The fetch times form a chain (each fetch is the first call at or after
    the previous fetch plus the lifetime), so each account's calls are
    scanned in time order: accounts are hash-partitioned, sorted, and
    streamed batch by batch with the current token's expiry carried over,
    so no account's calls are ever held in memory at once.
    """
    spark = responses.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism)
    lifetimes = accounts.select("account_id", "token_ttl_s")
    calls = (distinct_responses(responses, "account_id", "sent_at")
             .join(lifetimes, "account_id", "left")
             .withColumn("token_ttl_s", F.coalesce("token_ttl_s", F.lit(DEFAULT_TOKEN_TTL_S)))
             .select("account_id", F.unix_micros(F.col("sent_at").cast("timestamp")).alias("t"),
                     "token_ttl_s")
             .repartition(parts, "account_id")
             .sortWithinPartitions("account_id", "t"))

    def scan(batches):
        acct, n_calls, n_tokens, due, last = None, 0, 0, None, None
        for pdf in batches:
            ids = pdf["account_id"].to_numpy()
            times = pdf["t"].to_numpy()
            ttls = pdf["token_ttl_s"].to_numpy()
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            ends = np.r_[starts[1:], len(ids)]
            for a, b in zip(starts, ends):
                if ids[a] != acct:
                    if acct is not None:
                        yield _token_row(acct, n_calls, n_tokens, last)
                    acct, n_calls, n_tokens, due, last = ids[a], 0, 0, None, None
                ttl_us = int(ttls[a]) * 1_000_000
                idx = token_fetch_times(times[a:b], ttl_us, due)
                n_calls += b - a
                if len(idx):
                    n_tokens += len(idx)
                    last = int(times[a + idx[-1]])
                    due = last + ttl_us
        if acct is not None:
            yield _token_row(acct, n_calls, n_tokens, last)

    return calls.mapInPandas(
        scan, "account_id bigint, calls bigint, tokens bigint, last_fetch_at timestamp_ntz")


def _token_row(acct, calls: int, tokens: int, last_us: int) -> pd.DataFrame:
    return pd.DataFrame({"account_id": [int(acct)], "calls": [int(calls)], "tokens": [int(tokens)],
                         "last_fetch_at": [pd.Timestamp(last_us, unit="us")]})

SITE_PATTERN = r"^captures/([^/]+)/"


def site_summary(images: DataFrame, tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """Per capture site: groups, images, empty images, answered and pending work.

    The site is the folder after ``captures/`` in the image path. Responses
    are combined per (group, task) before they meet the images, so every
    join is one row to one row and a site holding a large share of the
    captures only makes its final aggregate larger, never a join key hot.
    """
    sized = images.withColumn("size", F.length("content"))  # bytes are read, but not shuffled
    imgs = distinct_images(sized, ["group_id", "task", "path", "size"]).select(
        "image_id", "group_id", "task", "size",
        F.when(F.col("path").rlike(SITE_PATTERN),
               F.regexp_extract("path", SITE_PATTERN, 1)).alias("site"))
    per_site = (imgs.groupBy("site")
                .agg(F.count_distinct("group_id").alias("groups"),
                     F.count(F.lit(1)).alias("images"),
                     F.count_if(F.col("size") == 0).alias("empty_images")))
    matched = imgs.join(tasks.select("task"), "task")
    work = matched.select("site", "group_id", "task").distinct()
    tried = (distinct_responses(responses, "group_id", "task", "status", "latency_ms").groupBy("group_id", "task")
             .agg(F.count(F.lit(1)).alias("attempts"),
                  F.bool_or(F.col("status") == 200).alias("answered"),
                  F.sum(F.when(F.col("status") == 200, F.col("latency_ms"))).alias("ok_ms"),
                  F.count(F.when(F.col("status") == 200, F.col("latency_ms"))).alias("ok_n")))
    done = (work.join(tried, ["group_id", "task"], "left").groupBy("site")
            .agg(F.count_if(F.coalesce(F.col("answered"), F.lit(False))).alias("answered_groups"),
                 F.count_if(~F.coalesce(F.col("answered"), F.lit(False))).alias("pending_groups"),
                 F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"),
                 (F.sum("ok_ms") / F.sum("ok_n")).alias("mean_latency_ms")))
    out = per_site.join(done, "site", "left")
    return out.select(
        "site", F.col("groups").cast("bigint").alias("groups"), "images", "empty_images",
        F.coalesce("answered_groups", F.lit(0)).cast("bigint").alias("answered_groups"),
        F.coalesce("pending_groups", F.lit(0)).cast("bigint").alias("pending_groups"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("mean_latency_ms").cast("double").alias("mean_latency_ms"))
