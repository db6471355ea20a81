"""Jobs that call remote services: health probes, the account query, the model.

Every job takes a ``transport`` (see :mod:`opsframe.sources.http`); by
default real HTTP is used. Model calls are stored under ``out`` before
anything reads them, so each request is sent once even when later steps run
again, and a rerun with the same ``out`` only sends requests without an
answer.
"""

from __future__ import annotations

import json
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.functions import logs as L
from opsframe.operators import inference as I
from opsframe.operators.remote import (ClientCredentials, ModelEndpoint, answer_fields,
                                       call_model, http_fetch, request_key)
from opsframe.session import job_output_dir
from opsframe.sources import rest
from opsframe.sources.files import write_parquet
from opsframe.sources.http import UrllibTransport
from opsframe.sources.logfiles import write_run_files
from opsframe.sources.parts import PartedTable
from opsframe.sources.tables import read_table

MODEL_SERVICE = "vision-gateway"
QUERY_SERVICE = "crm-rest"
ACCOUNT_QUERY = "SELECT Id, Name FROM Account"


def service_health_probe(spark: SparkSession, root: str, transport=None,
                         partitions: int | None = None) -> DataFrame:
    """GET every service account's api_url: status, JSON body, preview and error."""
    accounts = read_table(spark, root, "service_accounts").select("account_id", "service",
                                                                   "api_url")
    probed = http_fetch(accounts, "api_url", transport or UrllibTransport(), partitions)
    return probed.select("account_id", "service", "api_url", "status", "body_json", "preview",
                         "error", "latency_ms")


def _accounts(spark: SparkSession, root: str, service: str) -> list:
    """The accounts configured for one service; every task that calls the service needs them."""
    return (read_table(spark, root, "service_accounts").where(F.col("service") == service)
            .orderBy("account_id").collect())


def _login(row, token_path: str) -> ClientCredentials | None:
    if not row["username"] or not row["password"]:
        return None
    parts = urlsplit(row["api_url"])
    return ClientCredentials(f"{parts.scheme}://{parts.netloc}{token_path}", row["username"],
                             row["password"], lifetime_s=float(row["token_ttl_s"] or 3600))


def rest_account_query(spark: SparkSession, root: str, transport_spec: str | None = None,
                       transport_options: dict | None = None,
                       key_ranges: list | None = None, token_path: str = "/oauth2/token",
                       query: str = ACCOUNT_QUERY) -> DataFrame:
    """Run the account query against each account query service, all pages.

    One partition per service account and key range; ``instance`` names the
    service the record came from.
    """
    rest.register(spark)
    frames = []
    for row in _accounts(spark, root, QUERY_SERVICE):
        login = _login(row, token_path)
        if login is None:
            continue
        parts = urlsplit(row["api_url"])
        reader = (spark.read.format("rest_query")
                  .option("instance_url", f"{parts.scheme}://{parts.netloc}")
                  .option("query", query).option("token_url", login.token_url)
                  .option("client_id", login.client_id)
                  .option("client_secret", login.client_secret)
                  .option("key_ranges", json.dumps(key_ranges or [[None, None]])))
        if transport_spec:
            reader = (reader.option("transport", transport_spec)
                      .option("transport_options", json.dumps(transport_options or {})))
        frames.append(reader.load().withColumn("instance", F.lit(row["api_url"])))
    if not frames:
        return spark.createDataFrame([], "Id string, Name string, instance string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def account_login_extract(spark: SparkSession, login: ClientCredentials, out: str | None = None,
                          transport_spec: str | None = None, transport_options: dict | None = None,
                          key_ranges: list | None = None, query: str = ACCOUNT_QUERY) -> DataFrame:
    """Log in, run the account query at the host that the login names and save all pages as Parquet.

    Each of ``key_ranges`` (``[low, high]`` pairs of ids) is read by a task of its own.
    """
    out = out or job_output_dir(spark, "account_login_extract")
    rest.register(spark)
    options = {"query": query, "token_url": login.token_url, "client_id": login.client_id,
               "client_secret": login.client_secret, "username": login.username, "password": login.password,
               "key_ranges": json.dumps(key_ranges or [[None, None]]), "transport": transport_spec,
               "transport_options": json.dumps(transport_options or {})}
    given = {name: value for name, value in options.items() if value is not None}
    write_parquet(spark.read.format("rest_query").options(**given).load(), out)
    return spark.read.parquet(out)


def model_endpoints(spark: SparkSession, root: str,
                    token_path: str = "/oauth2/token") -> list[ModelEndpoint]:
    """Endpoints of the model service accounts that have credentials."""
    eps = []
    for row in _accounts(spark, root, MODEL_SERVICE):
        login = _login(row, token_path)
        if login is not None:
            eps.append(ModelEndpoint(int(row["account_id"]), row["api_url"], login))
    return eps


def all_requests(spark: SparkSession, root: str, tasks: list[str] | None = None) -> DataFrame:
    """Single- and multi-image requests with their key; optionally only ``tasks``."""
    images, prompts = read_table(spark, root, "images"), read_table(spark, root, "inspection_tasks")
    if tasks:
        prompts = prompts.where(F.col("task").isin(*tasks))
    single = I.single_image_requests(images, prompts).select(
        "group_id", "task", "image_id", "request")
    multi = I.multi_image_requests(images, prompts).select(
        "group_id", "task", F.lit(None).cast("bigint").alias("image_id"), "request")
    both = single.unionByName(multi)
    return both.withColumn("request_key", request_key("group_id", "task", "image_id", "request"))


def infer_and_store(spark: SparkSession, requests: DataFrame, store: str,
                    endpoints: list[ModelEndpoint], transport, partitions: int = 8,
                    max_attempts: int = 3, backoff_s: float = 1.0) -> DataFrame:
    """Send requests without a stored answer and append every attempt to ``store``."""
    pending = requests
    try:
        done = (spark.read.parquet(store).where(F.col("status") == 200)
                .select("request_key").distinct())
        pending = requests.join(done, "request_key", "left_anti")
    except Exception as err:  # no store yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    attempts = call_model(pending, endpoints, transport, partitions, max_attempts, backoff_s)
    ident = requests.select("request_key", "group_id", "task", "image_id")
    attempts.join(ident, "request_key").write.mode("append").parquet(store)
    return spark.read.parquet(store)


def model_infer(spark: SparkSession, root: str, out: str | None = None, transport=None,
                partitions: int = 8, backoff_s: float = 1.0) -> DataFrame:
    """Send every built request to the model; one stored row per attempt."""
    out = out or job_output_dir(spark, "model_infer")
    stored = infer_and_store(spark, all_requests(spark, root), f"{out}/responses",
                             model_endpoints(spark, root), transport or UrllibTransport(),
                             partitions, backoff_s=backoff_s)
    return answer_fields(stored).select(
        "request_key", "group_id", "task", "image_id", "attempt", "account_id", "sent_at",
        "token_ms", "latency_ms", "status", "answer", "error")


def final_attempts(stored: DataFrame) -> DataFrame:
    """The last attempt of every request, with the number of attempts made."""
    # Attempts of a request are few; a rerun into the same store numbers its
    # attempts from 1 again, so the last attempt is the latest one sent.
    w = Window.partitionBy("request_key")
    order = F.struct("sent_at", "attempt")
    last = (stored.withColumn("attempts", F.count(F.lit(1)).over(w))
            .withColumn("token_ms_total", F.sum("token_ms").over(w))
            .withColumn("_last", F.max(order).over(w))
            .where(order == F.col("_last")).drop("_last"))
    return answer_fields(last)


def _job_log(spark: SparkSession, results: DataFrame, job: str, message, out: str) -> None:
    """File one log line per result, in the order the calls were sent."""
    start = results.agg(F.min("sent_at")).first()[0]
    if start is None:
        return
    level = F.when(F.col("status") == 200, "INFO").otherwise("ERROR")
    lines = results.select(
        F.lit(job).alias("job_dir"), F.lit(start.strftime("%Y%m%d_%H%M%S")).alias("run_id"),
        F.unix_micros(F.col("sent_at").cast("timestamp")).alias("line_no"),
        L.line_text(F.col("sent_at"), level, message).alias("line"))
    # A job that goes on where it stopped writes the log of all its calls again.
    write_run_files(lines, out, replace=True)


def single_image_inspection_job(spark: SparkSession, root: str, out: str | None = None,
                                transport=None, backoff_s: float = 1.0) -> DataFrame:
    """Whole job: every single-image request is sent and its answer logged."""
    out = out or job_output_dir(spark, "single_image_inspection")
    images = read_table(spark, root, "images").select("image_id", "path").dropDuplicates(
        ["image_id"])
    reqs = all_requests(spark, root).where(F.col("image_id").isNotNull())
    stored = infer_and_store(spark, reqs, f"{out}/responses", model_endpoints(spark, root),
                             transport or UrllibTransport(), backoff_s=backoff_s)
    result = final_attempts(stored).join(images, "image_id", "left")
    message = F.when(F.col("status") == 200,
                     F.concat("path", F.lit(" was answered with "), "body"))\
        .otherwise(F.concat(F.lit("no answer: "), F.coalesce("error", F.col("status").cast("string"))))
    _job_log(spark, result, "single_image_inspection", message, f"{out}/logs")
    return result.select("image_id", "task", "path", "attempts", "status", "answer",
                         "latency_ms", "token_ms_total", "error")


def group_check_job(spark: SparkSession, root: str, task: str, job: str, out: str | None,
                    transport, backoff_s: float) -> DataFrame:
    """Whole job for one multi-image task: send each capture group and time it."""
    out = out or job_output_dir(spark, job)
    reqs = all_requests(spark, root, [task]).where(F.col("image_id").isNull())
    stored = infer_and_store(spark, reqs, f"{out}/responses", model_endpoints(spark, root),
                             transport or UrllibTransport(), backoff_s=backoff_s)
    result = final_attempts(stored)
    message = F.when(F.col("status") == 200,
                     F.concat(F.lit("answered after "), F.col("latency_ms").cast("string"), F.lit(" ms with "), "body"))\
        .otherwise(F.concat(F.lit("no answer: "), F.coalesce("error", F.col("status").cast("string"))))
    _job_log(spark, result, job, message, f"{out}/logs")
    return result.select("group_id", "task", "attempts", "status", "answer",
                         F.col("latency_ms").alias("api_latency_ms"),
                         F.col("token_ms_total").alias("token_ms"), "error")


def lights_check_job(spark: SparkSession, root: str, out: str | None = None, transport=None,
                     backoff_s: float = 1.0) -> DataFrame:
    """Whole job: each capture group with the lights prompts, answer and timings."""
    return group_check_job(spark, root, "lights", "lights_check", out, transport, backoff_s)


def cable_check_job(spark: SparkSession, root: str, out: str | None = None, transport=None,
                    backoff_s: float = 1.0) -> DataFrame:
    """Whole job: each capture group with the cabling prompts, answer and timings."""
    return group_check_job(spark, root, "cables", "cable_check", out, transport, backoff_s)


def requests_by_image(spark: SparkSession, root: str) -> DataFrame:
    """All requests, each with the first image it shows as its ``image_id``."""
    images, prompts = read_table(spark, root, "images"), read_table(spark, root, "inspection_tasks")
    first = I.assign_prompts(images, prompts, ["image_id", "group_id", "pos", "task"]).groupBy("group_id", "task").agg(
        F.min(F.struct("pos", "image_id")).alias("first"))
    return all_requests(spark, root).join(first, ["group_id", "task"]).select(
        "request_key", F.coalesce("image_id", "first.image_id").alias("image_id"), "group_id", "task", "request")


def answer_in_batches(requests: DataFrame, out: str, endpoints: list[ModelEndpoint], transport, batches: int = 16,
                      partitions: int = 8, max_attempts: int = 3, backoff_s: float = 1.0,
                      stop_after: int | None = None) -> DataFrame:
    """Send each request until its first answer with status 200; the last attempt of every request sent so far.

    Requests are built once and dealt into ``batches``. The attempts of a batch are
    published together when it is through, and a job that runs again with the same
    ``out`` goes on with the next one, so a stop repeats the calls of one batch at
    most. ``stop_after`` ends the job after that many batches, for example when its
    time slot is over. ``partitions`` calls are open at a time.
    """
    spark = requests.sparkSession
    queue = PartedTable(spark, f"{out}/requests", key="batch", width=1)
    answers = PartedTable(spark, f"{out}/attempts", key="batch", width=1)
    if not queue.exists():
        batch = F.pmod(F.xxhash64("request_key"), F.lit(batches))
        queue.commit(requests.withColumn("batch", batch), sort_by=["request_key"])
    left = [b for b in sorted(queue.parts()) if b > answers.meta().get("last_batch", -1)]
    for number in left[:stop_after]:
        attempts = call_model(queue.read([number]), endpoints, transport, partitions, max_attempts, backoff_s,
                              retryable=set(range(100, 600)) - {200})
        answers.commit(attempts.withColumn("batch", F.lit(number).cast("bigint")), {"last_batch": number},
                       sort_by=["request_key"], parts=[number])
    sent = queue.read().select("request_key", "image_id", "group_id", "task")
    if not answers.exists():
        return sent.limit(0).selectExpr("image_id", "group_id", "task", "0L attempts", "0 status", "'' body")
    last = answers.read().groupBy("request_key").agg(
        F.max("attempt").cast("bigint").alias("attempts"), F.max_by(F.struct("status", "body"), "attempt").alias("last"))
    return sent.join(last, "request_key").select("image_id", "group_id", "task", "attempts", "last.*")
