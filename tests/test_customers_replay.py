"""The set-based request replay equals applying requests one at a time."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from opsframe.operators import customers as C

FIELDS = C.FIELDS


def replay(table: dict, requests: list, hwm: int) -> dict:
    """Apply requests in seq order, one at a time, as the service would."""
    rows = dict(table)
    seen = set()
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        m = r["method"]
        if m not in ("POST", "PUT", "DELETE"):
            continue
        if m in ("PUT", "DELETE") and r["id"] is None:
            continue
        body = tuple(r[f] for f in FIELDS)
        if m in ("POST", "PUT") and (any(v is None for v in body)
                                     or len(r["name"]) > 100
                                     or any(len(v) > 50 for v in body[1:])):
            continue
        if m == "POST":
            hwm += 1
            rows[hwm] = body
        elif m == "PUT":
            if r["id"] in rows:
                rows[r["id"]] = body
        elif m == "DELETE":
            rows.pop(r["id"], None)
    return rows


names = st.one_of(st.none(), st.sampled_from(["", " a ", "Ann", "Bo", "x" * 100, "y" * 101]))
request = st.fixed_dictionaries({
    "method": st.sampled_from(["POST", "PUT", "DELETE", "PATCH", "post"]),
    "id": st.one_of(st.none(), st.integers(1, 12)),
    "name": names,
    "country_of_birth": st.sampled_from(["FR", "", "z" * 51, None, "FR"]),
    "country_of_residence": st.sampled_from(["DE", "de ", None, "DE"]),
    "segment": st.sampled_from(["", "A", None, "B"]),
})


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(base_ids=st.sets(st.integers(1, 8), max_size=6),
       reqs=st.lists(request, max_size=25), repeats=st.lists(st.integers(0, 24), max_size=4))
def test_replay_matches_sequential_model(spark, base_ids, reqs, repeats):
    table = {i: (f"n{i}", "FR", "DE", "A") for i in base_ids}
    log = [dict(r, seq=i + 1) for i, r in enumerate(reqs)]
    log += [dict(log[k]) for k in repeats if k < len(log)]  # repeated deliveries
    hwm = max(table, default=0)
    want = replay(table, log, hwm)
    t = spark.createDataFrame([(i, *v) for i, v in table.items()],
                              "id bigint, name string, country_of_birth string, "
                              "country_of_residence string, segment string")
    r = spark.createDataFrame(
        [(x["seq"], x["method"], x["id"], *[x[f] for f in FIELDS]) for x in log],
        "seq bigint, method string, id bigint, name string, country_of_birth string, "
        "country_of_residence string, segment string")
    got = {row.id: tuple(row[f] for f in FIELDS)
           for row in C.apply_requests(t, r, hwm).collect()}
    assert got == want
    diff = {row.id: row.change for row in C.table_diff(t, r, hwm).collect()}
    for i in set(table) | set(want):
        before, after = table.get(i), want.get(i)
        change = ("inserted" if before is None else "deleted" if after is None
                  else "updated" if before != after else None)
        assert diff.get(i) == change


def test_numbering_across_buckets(spark):
    from pyspark.sql import functions as F
    seqs = [1, 2, 5, 9, 10, 11, 30, 31, 100]
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
    got = sorted((r.seq, r.n) for r in C.number_in_order(df, "seq", 40, bucket_width=3).collect())
    assert got == [(s, 41 + i) for i, s in enumerate(seqs)]
    assert C.number_in_order(df.where(F.lit(False)), "seq", 0).count() == 0
