"""HTTP for executor-side calls: one small transport interface.

A transport sends one request and always returns a :class:`Reply`; network
failures and timeouts become replies with a null status and an error text,
so one failing call never fails a Spark task. Tests and offline runs pass
their own transport with the same ``send`` method.
"""

from __future__ import annotations

import importlib
import json
import ssl
import time
import urllib.error
import urllib.request
from dataclasses import dataclass


@dataclass
class Reply:
    status: int | None
    body: str | None
    error: str | None
    latency_ms: int


class UrllibTransport:
    """HTTP(S) with the standard library; TLS certificates are verified."""

    def __init__(self, timeout_s: float = 30.0):
        self.timeout_s = timeout_s

    def send(self, method: str, url: str, headers: dict | None = None,
             data: bytes | None = None) -> Reply:
        req = urllib.request.Request(url, data=data, method=method, headers=headers or {})
        start = time.perf_counter()
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s,
                                        context=ssl.create_default_context()) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return Reply(resp.status, body, None, _ms(start))
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return Reply(err.code, body, f"HTTP {err.code}: {err.reason}", _ms(start))
        except (urllib.error.URLError, OSError, ValueError) as err:
            return Reply(None, None, f"{type(err).__name__}: {err}", _ms(start))


def _ms(start: float) -> int:
    return int(round((time.perf_counter() - start) * 1000))


def load_transport(spec: str | None, options: str | None = None):
    """A transport from ``"package.module:factory"`` and JSON options, or urllib's."""
    if not spec:
        return UrllibTransport(**json.loads(options or "{}"))
    module, _, attr = spec.partition(":")
    factory = getattr(importlib.import_module(module), attr)
    return factory(**json.loads(options or "{}"))
