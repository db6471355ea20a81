"""Compare a Spark result with DuckDB running the statement of what a job returns."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{root}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, json_cols_value=False):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def normalise(rows, json_cols=()):
    out = []
    for row in rows:
        vals = []
        for i, v in enumerate(row):
            if i in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def compare(spark_df, root: str, sql: str, json_cols=()) -> tuple[list, list]:
    got_rows = [tuple(r) for r in spark_df.collect()]
    con = duckdb_over(root)
    want_rows = con.execute(sql).fetchall()
    want_cols = [d[0] for d in con.description]
    assert list(spark_df.columns) == want_cols, (spark_df.columns, want_cols)
    idx = tuple(spark_df.columns.index(c) for c in json_cols)
    return normalise(got_rows, idx), normalise(want_rows, idx)


def assert_matches(spark_df, root: str, sql: str, json_cols=()):
    got, want = compare(spark_df, root, sql, json_cols)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\n"
            f"only in sql: {missing}\nonly in spark: {extra}")
