"""Log files written the way the job loggers write them scan back to their records."""

from __future__ import annotations

import datetime as dt
import gzip

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from opsframe.sources.logfiles import scan_log_files

LEVELS = ["DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"]
# Message text, made up for the test: words, the field separator, non-ASCII,
# and continuation lines that never start with a timestamp.
words = st.sampled_from(["ok", "Traceback:", "  File x", "a | b", "é", "Finished f in 1.00 seconds",
                         "", "{'k': 1}", "→ done"])
# A message ending in a newline cannot be told from the file's final newline.
message = st.lists(words, min_size=1, max_size=4).map(lambda ws: "\n".join(ws)).filter(
    lambda m: not m.endswith("\n"))
record = st.tuples(st.sampled_from(LEVELS), message)
run = st.tuples(st.lists(record, min_size=1, max_size=8), st.integers(0, 8), st.booleans())


def _files(job, stamp, recs, cut, cut_off):
    start = dt.datetime(2024, 1, 1, 12, 0, 0)
    lines = [f"{start + dt.timedelta(seconds=i):%Y-%m-%d %H:%M:%S} | {lvl} | {msg}"
             for i, (lvl, msg) in enumerate(recs)]
    cut = min(cut, len(lines))
    base = f"logs/{job}/{job}_{stamp}.log"
    out = []
    if cut:
        out.append((base + ".1.gz", gzip.compress(("\n".join(lines[:cut]) + "\n").encode())))
    rest = "\n".join(lines[cut:])
    if rest or not cut:
        text = rest if cut_off else rest + "\n"
        out.append((base, text.encode()))
    return out, lines


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(runs=st.lists(run, min_size=1, max_size=4))
def test_scan_returns_every_record_in_order(spark, runs):
    files, want = [], set()
    for k, (recs, cut, cut_off) in enumerate(runs):
        job, stamp = f"job-{k}", f"2024010{k + 1}_120000"
        made, lines = _files(job, stamp, recs, cut, cut_off)
        files += made
        for n, (lvl, msg) in enumerate(recs, start=1):
            want.add((job, stamp, n, lvl, msg))
    df = spark.createDataFrame(files, "path string, content binary")
    got = {(r.job_dir, f"{r.run_ts:%Y%m%d_%H%M%S}", r.line_no, r.level, r.message)
           for r in scan_log_files(df).collect()}
    assert got == want
