"""Remote calls with in-process stand-in services (all replies made up for the test)."""

from __future__ import annotations

import json


from opsframe.operators.remote import (ClientCredentials, ModelEndpoint, TokenCache, call_model,
                                       http_fetch)
from opsframe.sources.http import Reply, UrllibTransport


class Clock:
    def __init__(self):
        self.now = 1000.0

    def __call__(self):
        return self.now


def test_token_reused_until_it_expires():
    clock, fetched = Clock(), []
    cache = TokenCache(lambda: (fetched.append(1) or f"t{len(fetched)}", 3600), clock)
    assert cache.get()[0] == "t1"
    clock.now += 3599.9
    assert cache.get()[0] == "t1"
    clock.now += 0.1  # exactly fetch time + lifetime: expired
    assert cache.get()[0] == "t2" and cache.fetches == 2


class FlakyModel:
    """Made-up model service: first call per body is a 503, then 200; tokens are fake."""

    def __init__(self):
        self.seen = {}

    def send(self, method, url, headers=None, data=None):
        if url.endswith("/token"):
            return Reply(200, json.dumps({"access_token": "fake"}), None, 0)
        assert headers["Authorization"] == "Bearer fake"
        n = self.seen.get(data, 0) + 1
        self.seen[data] = n
        if n == 1:
            return Reply(503, "busy", "HTTP 503", 1)
        return Reply(200, json.dumps({"choices": [{"message": {"content": data.decode()}}]}),
                     None, 1)


def test_model_calls_retry_and_record_every_attempt(spark):
    reqs = spark.createDataFrame([(f"k{i}", f"req{i}") for i in range(5)],
                                 "request_key string, request string")
    ep = ModelEndpoint(7, "https://model.example.test/v1",
                       ClientCredentials("https://model.example.test/token", "id", "secret"))
    rows = call_model(reqs, [ep], FlakyModel(), partitions=2, backoff_s=0).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.request_key, []).append((r.attempt, r.status))
    assert all(sorted(v) == [(1, 503), (2, 200)] for v in by_key.values()) and len(by_key) == 5


class DownService:
    """Made-up failure: every call is a connection error."""

    def send(self, method, url, headers=None, data=None):
        return Reply(None, None, "ConnectionError: refused", 0)


def test_failed_token_and_calls_give_error_rows(spark):
    reqs = spark.createDataFrame([("k", "r")], "request_key string, request string")
    ep = ModelEndpoint(1, "https://x.example.test", ClientCredentials("https://x.example.test/t",
                                                                      "a", "b"))
    rows = call_model(reqs, [ep], DownService(), partitions=1, max_attempts=2,
                      backoff_s=0).collect()
    assert [(r.attempt, r.status) for r in rows] == [(1, None), (2, None)]
    assert all(r.error.startswith("auth:") for r in rows)


class EchoService:
    """Made-up status service: 404 for multiples of five in URL length, text or JSON bodies."""

    def send(self, method, url, headers=None, data=None):
        if len(url) % 5 == 0:
            return Reply(404, "nope", "HTTP 404", 0)
        if "text" in url:
            return Reply(200, "x" * 500, None, 0)
        return Reply(200, json.dumps({"url": url}), None, 0)


def test_http_fetch_status_json_and_preview(spark):
    urls = ["https://a.example.test/1", "https://a.example.test/text", "https://b.example.test/x0",
            None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r for r in http_fetch(df, "url", EchoService()).collect()}
    for u in urls[:3]:
        r = got[u]
        if len(u) % 5 == 0:
            assert r.status == 404 and r.body_json is None
        elif "text" in u:
            assert r.status == 200 and r.body_json is None and r.preview == "x" * 200
        else:
            assert json.loads(r.body_json) == {"url": u}
    assert got[None].status is None and got[None].error == "no url"


def test_urllib_transport_reports_unreachable_hosts():
    reply = UrllibTransport(timeout_s=2).send("GET", "http://nonexistent.invalid/")
    assert reply.status is None and reply.error


class PagedAccounts:
    """Made-up query service with three pages; the token is fake."""

    def send(self, method, url, headers=None, data=None):
        if url.endswith("/token"):
            return Reply(200, json.dumps({"access_token": "fake"}), None, 0)
        if "/query/c-" in url:
            n = int(url.rsplit("-", 1)[1])
            done = n >= 4
            body = {"done": done, "records": [{"Id": f"00{n}", "Name": f"n{n}"},
                                              {"Id": f"00{n + 1}", "extra": 1}]}
            if not done:
                body["nextRecordsUrl"] = f"/services/data/v59.0/query/c-{n + 2}"
            return Reply(200, json.dumps(body), None, 0)
        body = {"done": False, "nextRecordsUrl": "/services/data/v59.0/query/c-2",
                "records": [{"Id": "000", "Name": "first"}, {"id": "lower", "Name": "x"}]}
        return Reply(200, json.dumps(body), None, 0)


def paged_accounts():
    return PagedAccounts()


def test_rest_query_follows_next_page_links(spark):
    from opsframe.sources import rest
    rest.register(spark)
    df = (spark.read.format("rest_query").option("instance_url", "https://crm.example.test")
          .option("query", "SELECT Id, Name FROM Account").option("token", "fake")
          .option("transport", "test_remote:paged_accounts").load())
    assert sorted(map(tuple, df.collect()), key=str) == sorted(
        [("000", "first"), (None, "x"), ("002", "n2"), ("003", None), ("004", "n4"),
         ("005", None)], key=str)


def test_ranged_query_quotes_bounds():
    from opsframe.sources.rest import ranged_query
    assert ranged_query("SELECT Id FROM A", "Id", "a'b", None) == "SELECT Id FROM A WHERE Id >= 'a\\'b'"
    assert ranged_query("SELECT Id FROM A", "Id", None, None) == "SELECT Id FROM A"


def test_rest_query_pushes_key_filters_into_the_query(spark):
    from pyspark.sql import functions as F
    from opsframe.sources import rest
    rest.register(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        df = (spark.read.format("rest_query").option("instance_url", "https://crm.example.test")
              .option("query", "SELECT Id, Name FROM Account").option("token", "fake")
              .option("transport", "test_remote:recording_accounts")
              .option("filter_pushdown", "true").load()
              .where(F.col("Id") >= "003"))
        assert sorted(r.Id for r in df.collect()) == ["003", "004"]
    finally:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "false")


class RecordingAccounts:
    """Made-up query service that applies the Id bound found in the query text."""

    def send(self, method, url, headers=None, data=None):
        import urllib.parse
        q = urllib.parse.parse_qs(urllib.parse.urlsplit(url).query)["q"][0]
        assert "WHERE Id >= '003'" in q
        rows = [{"Id": f"00{i}", "Name": f"n{i}"} for i in range(5) if f"00{i}" >= "003"]
        return Reply(200, json.dumps({"done": True, "records": rows}), None, 0)


def recording_accounts():
    return RecordingAccounts()


def test_image_scan_reads_files_with_base64(spark, tmp_path):
    import base64
    from opsframe.sources.images import image_scan
    data = {"a.jpg": b"\xff\xd8" + bytes(range(100)), "b.png": b"\x89PNG" * 30, "c.txt": b"x"}
    for name, content in data.items():
        (tmp_path / name).write_bytes(content)
    got = {r.path.rsplit("/", 1)[1]: r for r in image_scan(spark, str(tmp_path)).collect()}
    assert set(got) == {"a.jpg", "b.png"}
    for name, r in got.items():
        assert r.size_bytes == len(data[name])
        assert r.content_b64 == base64.b64encode(data[name]).decode()


def test_generic_validation_and_masking(spark):
    from opsframe.functions.text import mask_columns
    from opsframe.operators.validation import validate
    df = spark.createDataFrame([("1", "abc", None), ("x", "abcdef", "p"), (None, "", "")],
                               "n string, name string, secret string")
    out = validate(df, required=["n"], types={"n": "int"}, max_length={"name": 5})
    assert [r.errors for r in out.orderBy("name").collect()] == [
        ["missing_n"], [], ["bad_type_n", "too_long_name"]]
    masked = mask_columns(df, ["secret"]).orderBy("name").collect()
    assert [r.secret for r in masked] == ["<not found>", "<not found>", "*"]


class OutageThenUp:
    """Made-up model service that is down or up; tokens are fake."""

    def __init__(self, up: bool):
        self.up = up

    def send(self, method, url, headers=None, data=None):
        if url.endswith("/token"):
            return Reply(200, json.dumps({"access_token": "fake"}), None, 0)
        if not self.up:
            return Reply(503, "down", "HTTP 503", 0)
        return Reply(200, json.dumps({"choices": [{"message": {"content": "ok"}}]}), None, 0)


def test_rerun_sends_only_unanswered_requests_and_reports_the_latest_attempt(spark, tmp_path):
    from opsframe.plans.remote import final_attempts, infer_and_store
    reqs = spark.createDataFrame(
        [(f"k{i}", "r", i, "lights", None) for i in range(3)],
        "request_key string, request string, group_id bigint, task string, image_id bigint")
    ep = ModelEndpoint(1, "https://m.example.test/v1",
                       ClientCredentials("https://m.example.test/token", "id", "secret"))
    store = str(tmp_path / "store")
    infer_and_store(spark, reqs, store, [ep], OutageThenUp(False), partitions=1, max_attempts=2,
                    backoff_s=0)
    stored = infer_and_store(spark, reqs, store, [ep], OutageThenUp(True), partitions=1,
                             max_attempts=2, backoff_s=0)
    last = {r.request_key: (r.status, r.attempts, r.answer)
            for r in final_attempts(stored).collect()}
    assert last == {f"k{i}": (200, 3, "ok") for i in range(3)}
    # A third run has nothing left to send.
    again = infer_and_store(spark, reqs, store, [ep], OutageThenUp(False), partitions=1,
                            max_attempts=2, backoff_s=0)
    assert again.count() == stored.count()
