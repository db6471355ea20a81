"""A paged REST query service as a Spark data source (``format("rest_query")``).

The service answers ``GET <instance>/services/data/<version>/query?q=<query>``
with ``{"records": [...], "done": bool, "nextRecordsUrl": "..."}`` and a
bearer token is required. The reader follows ``nextRecordsUrl`` until
``done``, so extracts larger than one page are never cut short. Each
partition runs the query restricted to one range of the key field, so large
objects are read by several tasks at once.

Options:

* ``query`` (a ``SELECT`` without ``WHERE``) and ``instance_url``, which may be left
  out when the login names the host to query; the host it names comes first;
* ``key_field`` (default ``Id``) and ``key_ranges``, a JSON list of
  ``[low, high]`` pairs, ``null`` for an open end; one partition each;
* ``token``, or ``token_url`` with ``client_id`` and ``client_secret``, and with
  ``username`` and ``password`` to log in as a user;
* ``transport`` (``"module:factory"``) and ``transport_options`` (JSON);
* ``version`` (default ``v59.0``);
* ``filter_pushdown`` (default false): move comparisons of the key field
  with strings into the query (needs ``spark.sql.python.filterPushdown.enabled``).

Record fields are read under exactly the schema's names; missing fields are
null and extra fields are ignored. The number of pages has no limit. A page that
is not a 200 reply, or one that names a page read before as the next, fails the
task, so Spark retries it and a failed extract never looks complete.
"""

from __future__ import annotations

import json
import urllib.parse
from collections.abc import Iterator

from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, GreaterThan,
                                    GreaterThanOrEqual, InputPartition, LessThan,
                                    LessThanOrEqual)

from opsframe.operators.remote import ClientCredentials
from opsframe.sources.http import load_transport


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ranged_query(query: str, key: str, low: str | None, high: str | None,
                 extra: list[tuple[str, str]] = ()) -> str:
    """``query`` restricted to ``low <= key < high`` and the ``(op, value)`` conditions."""
    conds = []
    if low is not None:
        conds.append(f"{key} >= {_quote(low)}")
    if high is not None:
        conds.append(f"{key} < {_quote(high)}")
    conds += [f"{key} {op} {_quote(v)}" for op, v in extra]
    return f"{query} WHERE {' AND '.join(conds)}" if conds else query


_PUSHABLE = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<",
             LessThanOrEqual: "<="}


class RestQueryDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "rest_query"

    def schema(self) -> str:
        return self.options.get("schema", "Id string, Name string")

    def reader(self, schema) -> DataSourceReader:
        opts = dict(self.options)
        if opts.get("filter_pushdown", "false").lower() == "true":
            return PushdownRestQueryReader(schema, opts)
        return RestQueryReader(schema, opts)


class RestQueryReader(DataSourceReader):
    def __init__(self, schema, options: dict):
        self.fields = [f.name for f in schema.fields]
        self.options = options
        self.pushed: list[tuple[str, str]] = []


    def partitions(self) -> list[InputPartition]:
        ranges = json.loads(self.options.get("key_ranges", "[[null, null]]"))
        return [InputPartition(json.dumps(r)) for r in ranges]

    def read(self, partition) -> Iterator[tuple]:
        opts = self.options
        transport = load_transport(opts.get("transport"), opts.get("transport_options"))
        token, base = opts.get("token"), opts.get("instance_url")
        if not token:
            login = ClientCredentials(opts["token_url"], opts["client_id"], opts["client_secret"],
                                      username=opts.get("username"),
                                      password=opts.get("password")).login(transport)
            token, base = login.token, login.instance_url or base
        if not base:
            raise ValueError("neither the login nor instance_url names the host to query")
        low, high = json.loads(partition.value)
        base = base.rstrip("/")
        query = ranged_query(opts["query"], opts.get("key_field", "Id"), low, high, self.pushed)
        url = (f"{base}/services/data/{opts.get('version', 'v59.0')}/query?"
               + urllib.parse.urlencode({"q": query}))
        headers = {"Authorization": f"Bearer {token}"}
        seen = set()
        while url not in seen:
            seen.add(url)
            reply = transport.send("GET", url, headers)
            if reply.status != 200 or reply.body is None:
                raise RuntimeError(f"query page failed: {reply.status} {reply.error}")
            page = json.loads(reply.body)
            for rec in page.get("records") or []:
                rec = rec if isinstance(rec, dict) else {}
                yield tuple(_text(rec.get(f)) for f in self.fields)
            nxt = page.get("nextRecordsUrl")
            if page.get("done", True) or not nxt:
                return
            url = base + nxt
        raise RuntimeError(f"the next page was read before: {url}")


class PushdownRestQueryReader(RestQueryReader):
    """Reader that also moves key comparisons into the query's WHERE clause.

    Chosen with option ``filter_pushdown=true``; Spark then requires
    ``spark.sql.python.filterPushdown.enabled``.
    """

    def pushFilters(self, filters):
        key = self.options.get("key_field", "Id")
        for f in filters:
            op = _PUSHABLE.get(type(f))
            if op and f.attribute == (key,) and isinstance(f.value, str):
                self.pushed.append((op, f.value))
            else:
                yield f



def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value)


def register(spark) -> None:
    spark.dataSource.register(RestQueryDataSource)
