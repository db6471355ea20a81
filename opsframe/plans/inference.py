"""Jobs over captured images, inspection prompts and model responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.operators import inference as I
from opsframe.operators import labels as L
from opsframe.session import job_output_dir
from opsframe.sources.files import write_parquet
from opsframe.sources.tables import read_table


def _images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "images")


def _tasks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inspection_tasks")


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_responses")


def image_scan_base64(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct image with its size and one-line base64 text."""
    imgs = I.with_base64(I.distinct_images(_images(spark, root),
                                           ["group_id", "pos", "path", "content"]))
    return imgs.select("image_id", "group_id", "pos", "path", "size_bytes", "content_b64")


def prompt_assign(spark: SparkSession, root: str) -> DataFrame:
    """Each matched image with the prompts of its inspection task."""
    a = I.assign_prompts(_images(spark, root), _tasks(spark, root),
                         ["image_id", "group_id", "pos", "task"])
    return a.select("image_id", "group_id", "pos", "task", "images_per_request",
                    "system_content", "user_content")


def image_task_unmatched(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write images whose task is missing or unknown apart; return them."""
    out = out or job_output_dir(spark, "image_task_unmatched")
    write_parquet(I.unmatched_images(_images(spark, root), _tasks(spark, root)), out)
    return spark.read.parquet(out)


def single_image_requests(spark: SparkSession, root: str) -> DataFrame:
    """One model request per image of a single-image task."""
    r = I.single_image_requests(_images(spark, root), _tasks(spark, root))
    return r.select("image_id", "task", "request")


def multi_image_requests(spark: SparkSession, root: str) -> DataFrame:
    """One model request per capture group of a multi-image task."""
    return I.multi_image_requests(_images(spark, root), _tasks(spark, root))


def image_group_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Capture groups that are incomplete, oversized, unordered or taskless."""
    return I.group_integrity(_images(spark, root), _tasks(spark, root))


def empty_image_report(spark: SparkSession, root: str) -> DataFrame:
    """Images with empty content, which cannot be sent for inspection."""
    return I.empty_images(_images(spark, root))


def latest_model_answer(spark: SparkSession, root: str) -> DataFrame:
    """Per capture group and task, the answer of the latest successful response."""
    return I.latest_answers(_responses(spark, root))


def pending_inference_requests(spark: SparkSession, root: str) -> DataFrame:
    """Capture groups and tasks still lacking a successful answer."""
    return I.pending_requests(_images(spark, root), _tasks(spark, root), _responses(spark, root))


def inference_latency_by_task(spark: SparkSession, root: str) -> DataFrame:
    """Calls, outcomes and latency of successful calls per task."""
    return I.latency_by_task(_responses(spark, root))


def inference_latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency of successful calls per task."""
    from opsframe.operators.logs import approx_quantiles

    ok = (I.distinct_responses(_responses(spark, root), "task", "status", "latency_ms")
          .where((F.col("status") == 200) & F.col("latency_ms").isNotNull()))
    return approx_quantiles(ok, "task", "latency_ms", [0.5, 0.95, 0.99], ["p50", "p95", "p99"])


def token_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Model tokens used per service account and day."""
    return I.token_usage_daily(_responses(spark, root))


def token_acquisitions(spark: SparkSession, root: str) -> DataFrame:
    """Access tokens each service account fetches under reuse until expiry."""
    accounts = read_table(spark, root, "service_accounts")
    return I.token_acquisitions(_responses(spark, root), accounts)


def request_retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, failures by kind and final outcome per capture group and task."""
    return I.retry_summary(_responses(spark, root))


def site_inspection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per capture site: captures, images, empty images, answered and pending groups."""
    return I.site_summary(_images(spark, root), _tasks(spark, root), _responses(spark, root))


def model_answer_labels(spark: SparkSession, root: str) -> DataFrame:
    """The label of every part judged by each request's latest answer."""
    answers = L.chosen_answers(read_table(spark, root, "model_calls"), ["request_key"])
    labels = L.label_answers(answers, read_table(spark, root, "label_rules"))
    return labels.select("request_key", "part", "label", "call_id", "group_id", "task")


def inspection_findings(spark: SparkSession, root: str) -> DataFrame:
    """Capture groups per site, task, part and label, from each group's latest answer."""
    answers = L.chosen_answers(read_table(spark, root, "model_calls"), ["group_id", "task"])
    labels = L.label_answers(answers, read_table(spark, root, "label_rules"))
    return L.findings_per_site(labels, _images(spark, root), I.SITE_PATTERN)


def prompt_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """How labels of the same captures change when a request is sent again with other prompts."""
    answers = L.chosen_answers(read_table(spark, root, "model_calls"), ["request_key"])
    return L.label_changes(L.label_answers(answers, read_table(spark, root, "label_rules")))
