"""Model calls in batches: what a stop repeats, and when a request is given up (replies are made up for the test)."""

import json
import os
from collections import Counter

import pytest

from opsframe.operators.remote import ClientCredentials, ModelEndpoint
from opsframe.plans.remote import answer_in_batches
from opsframe.sources.http import Reply
from opsframe.sources.parts import PartedTable

ENDPOINT = ModelEndpoint(7, "https://model.example.test/v1",
                         ClientCredentials("https://model.example.test/token", "id", "secret"))


class CountingModel:
    """Notes every call in a shared file; breaks down at the request ``broken``."""

    def __init__(self, calls: str, broken: str = ""):
        self.calls, self.broken = calls, broken

    def send(self, method, url, headers=None, data=None):
        if url.endswith("/token"):
            return Reply(200, json.dumps({"access_token": "fake"}), None, 0)
        with open(self.calls, "a") as file:
            file.write(data.decode() + "\n")
        if data.decode() == self.broken:
            raise OSError("worker lost")
        number = int(data[1:])
        if number % 10 == 0:
            return Reply(None, None, "timed out", 1)
        return Reply(404 if number % 10 == 1 else 200, f"answer {number}", None, 1)


def test_a_stop_repeats_one_batch_at_most(spark, tmp_path):
    calls, out = str(tmp_path / "calls"), str(tmp_path / "out")
    requests = spark.createDataFrame([(f"k{i}", i, i // 3, "lights", f"r{i}") for i in range(60)],
                                     "request_key string, image_id long, group_id long, task string, request string")
    run = lambda **options: answer_in_batches(requests, out, [ENDPOINT], batches=6, partitions=2, backoff_s=0, **options)
    assert run(transport=CountingModel(calls), stop_after=0).count() == 0
    some = run(transport=CountingModel(calls), stop_after=1).count()
    assert 0 < some < 60
    lost = next(i for i in range(60) if f"r{i}" not in open(calls).read().split())
    with pytest.raises(Exception, match="worker lost"):
        run(transport=CountingModel(calls, broken=f"r{lost}"))
    found = {r.image_id: (r.group_id, r.attempts, r.status, r.body) for r in run(transport=CountingModel(calls)).collect()}
    assert found == {i: (i // 3, 3, None, None) if i % 10 == 0 else
                     (i // 3, 3, 404, f"answer {i}") if i % 10 == 1 else (i // 3, 1, 200, f"answer {i}") for i in range(60)}
    sent = Counter(open(calls).read().split())
    queue = PartedTable(spark, f"{out}/requests", key="batch", width=1).read()
    batch = {r.request_key: r.batch for r in queue.collect()}
    repeated = {batch[f"k{i}"] for i in range(60) if sent[f"r{i}"] > found[i][1]}
    assert repeated == {batch[f"k{lost}"]}
    before = os.path.getsize(calls)
    assert run(transport=CountingModel(calls)).count() == 60 and os.path.getsize(calls) == before
