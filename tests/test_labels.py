"""Labels of model answers against a plain reading of the rules."""

from __future__ import annotations

import json
import re
from collections import Counter

import pandas as pd
import pytest

from opsframe.plans import inference as I


def answers(root: str) -> pd.DataFrame:
    calls = pd.read_parquet(f"{root}/model_calls.parquet").drop_duplicates("call_id")

    def text(body):
        try:
            return json.loads(body)["choices"][0]["message"]["content"]
        except (ValueError, KeyError, TypeError, IndexError):
            return None
    calls["answer"] = [text(b) if s == 200 else None for s, b in zip(calls.status, calls.body)]
    return calls[calls.answer.notna()].sort_values(["sent_at", "call_id"])


def labels(answer: str, task: str, rules: list) -> dict:
    clauses = [{w.lower() for w in re.findall(r"[^\W_]+", c)} for c in re.split(r"[\n.;]", answer)]
    found = {r.part: "not_stated" for r in rules if r.task == task}
    for r in sorted(rules, key=lambda r: -r.rule_id):
        words = list(r.words)
        if r.task == task and words and None not in words and any({w.lower() for w in words} <= c for c in clauses):
            found[r.part] = r.label
    return found


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_labels_findings_and_changes(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    rules = list(pd.read_parquet(f"{root}/label_rules.parquet").itertuples())
    found = answers(root)

    latest = list(found.drop_duplicates("request_key", keep="last").itertuples())
    want = {(a.request_key, part, label, a.call_id, a.group_id, a.task)
            for a in latest for part, label in labels(a.answer, a.task, rules).items()}
    got = [tuple(r) for r in I.model_answer_labels(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want
    assert len({label for _, _, label, *_ in want}) > 3

    changes, before = Counter(), {}
    for a in latest:
        new = labels(a.answer, a.task, rules)
        for part, old in before.get((a.group_id, a.task), {}).items():
            changes[a.task, part, old, new[part]] += 1
        before[a.group_id, a.task] = new
    assert {tuple(r[:4]): r[4] for r in I.prompt_change_effect(spark, root).collect()} == changes

    images = pd.read_parquet(f"{root}/images.parquet", columns=["image_id", "group_id", "path"])
    paths = dict(images.sort_values("image_id", ascending=False)[["group_id", "path"]].itertuples(index=False))
    sites = Counter()
    for a in found.drop_duplicates(["group_id", "task"], keep="last").itertuples():
        parts = (paths.get(a.group_id) or "").split("/")
        site = parts[1] if len(parts) > 2 and parts[0] == "captures" else None
        sites.update((site, a.task, part, label) for part, label in labels(a.answer, a.task, rules).items())
    assert {tuple(r[:4]): r[4] for r in I.inspection_findings(spark, root).collect()} == sites
