"""Calls to remote services from executors: probes, tokens and model calls.

Calls run in ``mapInPandas``: each partition opens its own session, holds its
own access token and reuses it until it expires, so the number of partitions
caps the number of concurrent callers. Spark may run a task again after a
failure, which repeats its calls; results are therefore written to storage
once and read back, and stored answers are never requested again.
"""

from __future__ import annotations

import json
import time
import urllib.parse
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.sources.http import Reply

PREVIEW_CHARS = 200


class TokenCache:
    """A bearer token fetched on first use and reused until it expires."""

    def __init__(self, fetch: Callable[[], tuple[str, float]], clock=time.time):
        self._fetch = fetch
        self._clock = clock
        self.token: str | None = None
        self.expires_at = 0.0
        self.fetches = 0

    def get(self) -> tuple[str, int]:
        """The current token and the milliseconds spent fetching it now (0 if reused)."""
        now = self._clock()
        if self.token is not None and now < self.expires_at:
            return self.token, 0
        start = time.perf_counter()
        self.token, lifetime_s = self._fetch()
        self.expires_at = now + lifetime_s
        self.fetches += 1
        return self.token, int(round((time.perf_counter() - start) * 1000))


@dataclass(frozen=True)
class Login:
    """What a login returns: the token, how long it lives, and the host to query if the service names one."""

    token: str
    lifetime_s: float
    instance_url: str | None


@dataclass(frozen=True)
class ClientCredentials:
    """OAuth login as a client, or as a user when ``username`` is given; the token lives ``lifetime_s`` seconds."""

    token_url: str
    client_id: str
    client_secret: str
    scope: str | None = None
    lifetime_s: float = 3600.0
    username: str | None = None
    password: str | None = None

    def login(self, transport) -> Login:
        form = {"grant_type": "client_credentials", "client_id": self.client_id,
                "client_secret": self.client_secret}
        if self.username is not None:
            form |= {"grant_type": "password", "username": self.username, "password": self.password or ""}
        if self.scope:
            form["scope"] = self.scope
        reply = transport.send("POST", self.token_url,
                               {"Content-Type": "application/x-www-form-urlencoded"},
                               urllib.parse.urlencode(form).encode())
        if reply.status != 200 or not reply.body:
            raise RuntimeError(f"token request failed: {reply.status} {reply.error}")
        answer = json.loads(reply.body)
        return Login(answer["access_token"], self.lifetime_s, answer.get("instance_url"))

    def fetch(self, transport) -> tuple[str, float]:
        login = self.login(transport)
        return login.token, login.lifetime_s


_FETCH_SCHEMA = "status int, body string, error string, latency_ms bigint"


def http_fetch(df: DataFrame, url_col: str, transport, partitions: int | None = None) -> DataFrame:
    """GET every URL of ``url_col``; adds status, body, error, latency_ms, body_json, preview.

    ``body_json`` is the body re-serialised when it is JSON, else null;
    ``preview`` its first 200 characters.
    """
    src = df.repartition(partitions) if partitions else df
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in src.schema.fields]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies = [transport.send("GET", u) if u else Reply(None, None, "no url", 0)
                       for u in pdf[url_col]]
            yield pdf.assign(status=pd.array([r.status for r in replies], dtype="Int32"),
                             body=[r.body for r in replies], error=[r.error for r in replies],
                             latency_ms=[r.latency_ms for r in replies])

    out = src.mapInPandas(fetch, ", ".join(fields + [_FETCH_SCHEMA]))
    return (out.withColumn("body_json", F.to_json(F.try_parse_json("body")))
            .withColumn("preview", F.substring("body", 1, PREVIEW_CHARS)))


@dataclass(frozen=True)
class ModelEndpoint:
    """One service account of the model service: where to call and how to log in."""

    account_id: int
    api_url: str
    credentials: ClientCredentials


ATTEMPT_SCHEMA = ("request_key string, attempt int, account_id bigint, sent_at timestamp_ntz, "
                  "token_ms bigint, latency_ms bigint, status int, body string, error string")

RETRYABLE = {429, 500, 502, 503, 504}


def call_model(requests: DataFrame, endpoints: list[ModelEndpoint], transport,
               partitions: int = 8, max_attempts: int = 3, backoff_s: float = 1.0,
               retryable: Container[int] = frozenset(RETRYABLE)) -> DataFrame:
    """POST each ``request`` (keyed by ``request_key``); one row per attempt.

    Partition ``i`` calls through endpoint ``i mod len(endpoints)`` with that
    account's token. Timeouts and ``retryable`` statuses (429 and some 5xx) are
    retried with exponential backoff up to ``max_attempts``.
    """
    if not endpoints:
        raise ValueError("no model endpoint given")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        ep = endpoints[(ctx.partitionId() if ctx else 0) % len(endpoints)]
        tokens = TokenCache(lambda: ep.credentials.fetch(transport))
        for pdf in batches:
            rows = []
            for key, body in zip(pdf["request_key"], pdf["request"]):
                for attempt in range(1, max_attempts + 1):
                    sent = datetime.now(timezone.utc).replace(tzinfo=None)
                    try:
                        token, token_ms = tokens.get()
                        reply = transport.send(
                            "POST", ep.api_url,
                            {"Authorization": f"Bearer {token}",
                             "Content-Type": "application/json"}, body.encode())
                    except (RuntimeError, ValueError, KeyError) as err:
                        token_ms, reply = 0, Reply(None, None, f"auth: {err}", 0)
                    rows.append((key, attempt, ep.account_id, sent, token_ms, reply.latency_ms,
                                 reply.status, reply.body, reply.error))
                    if reply.status is not None and reply.status not in retryable:
                        break
                    if attempt < max_attempts and backoff_s > 0:
                        time.sleep(backoff_s * 2 ** (attempt - 1))
            cols = ["request_key", "attempt", "account_id", "sent_at", "token_ms", "latency_ms",
                    "status", "body", "error"]
            out = pd.DataFrame(rows, columns=cols)
            out["status"] = out["status"].astype("Int32")
            yield out

    keyed = requests.select("request_key", "request").repartition(partitions, "request_key")
    return keyed.mapInPandas(run, ATTEMPT_SCHEMA)


def request_key(*cols) -> F.Column:
    """Stable key of a request: SHA-256 of its body and identifying columns."""
    return F.sha2(F.concat_ws("\u0001", *[F.col(c).cast("string") for c in cols]), 256)


def answer_fields(responses: DataFrame) -> DataFrame:
    """Add ``answer`` and ``finish_reason`` from model reply bodies."""
    doc = F.try_parse_json("body")
    return (responses
            .withColumn("answer", F.try_variant_get(doc, "$.choices[0].message.content", "string"))
            .withColumn("finish_reason",
                        F.try_variant_get(doc, "$.choices[0].finish_reason", "string")))
