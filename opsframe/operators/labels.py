"""Labels read from the vision model's free-text answers by a table of word rules.

A rule names a task, a part (a light, a port, the view), a label and words. It
applies to an answer when one clause of the answer holds all its words. Of the
rules that apply to a part, the one with the lowest ``rule_id`` gives the label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOT_STATED = "not_stated"

CLAUSE_END = r"[\n.;]"
WORD = r"[\p{L}\p{Nd}]+"


def chosen_answers(calls: DataFrame, keys: list[str]) -> DataFrame:
    """The latest answer per ``keys``, with its call_id, request_key, group_id, task and sent_at.

    Calls without status 200, valid JSON or an answer text don't count. Ties go to the highest call_id.
    """
    answer = F.try_variant_get(F.try_parse_json("body"), "$.choices[0].message.content", "string")
    answers = (calls.where(F.col("status") == 200)
               .select("call_id", "request_key", "group_id", "task", "sent_at", answer.alias("answer"))
               .where(F.col("answer").isNotNull()))
    rest = [c for c in answers.columns if c not in keys]
    latest = answers.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct("sent_at", "call_id")).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def label_answers(answers: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per answer and part of its task's rules, with the ``label``; parts not judged get 'not_stated'.

    Words are compared without regard to case. The planner broadcasts the rules while they are small.
    """
    clauses = F.transform(F.split("answer", CLAUSE_END),
                          lambda c: F.transform(F.regexp_extract_all(c, F.lit(WORD), F.lit(0)), F.lower))
    rules = rules.select("rule_id", "task", "part", "label", F.transform("words", F.lower).alias("words"))
    usable = (F.size("words") > 0) & ~F.exists("words", lambda w: w.isNull())
    stated = F.exists("clauses", lambda clause: F.size(F.array_except("words", clause)) == 0)
    ident = [c for c in answers.columns if c != "answer"]
    judged = (answers.withColumn("clauses", clauses).drop("answer").join(rules, "task")
              .withColumn("_applies", F.when(usable & stated, F.col("rule_id"))))
    return (judged.groupBy(*ident, "part")
            .agg(F.coalesce(F.min_by("label", "_applies"), F.lit(NOT_STATED)).alias("label")))


def findings_per_site(labels: DataFrame, images: DataFrame, site_pattern: str) -> DataFrame:
    """Number of capture groups per site, task, part and label.

    ``labels`` holds one label per group, task and part. A group's site is read from the path of its image with the
    lowest image_id; groups without such a path count under a null site.
    """
    paths = images.groupBy("group_id").agg(F.min_by("path", "image_id").alias("path"))
    site = F.when(F.col("path").rlike(site_pattern), F.regexp_extract("path", site_pattern, 1))
    sites = paths.select("group_id", site.alias("site"))
    return (labels.join(sites, "group_id", "left").groupBy("site", "task", "part", "label")
            .agg(F.count(F.lit(1)).alias("groups")))


def label_changes(labels: DataFrame) -> DataFrame:
    """How often a part's label went from ``old_label`` to ``new_label`` between requests for the same capture.

    ``labels`` holds one label per request_key and part. The requests of a group and task are compared in the order
    in which their answers were sent for.
    """
    order = Window.partitionBy("group_id", "task", "part").orderBy("sent_at", "call_id")
    compared = labels.withColumn("old_label", F.lag("label").over(order)).where(F.col("old_label").isNotNull())
    return (compared.groupBy("task", "part", "old_label", F.col("label").alias("new_label"))
            .agg(F.count(F.lit(1)).alias("comparisons")))
