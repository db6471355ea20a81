"""Reading logs in other line layouts, and runs put together from their files."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from opsframe.sources.logfiles import DASHED_LINES, LineLayout, read_run_texts, run_files, text_records, write_run_texts
from opsframe.sources.textfiles import PACKS


def test_records_of_a_dashed_log(spark):
    text = ("cut off\nline\n2024-01-02 03:04:05,678 - INFO - a - b\nmore\n\n"
            "2024-01-02 03:04:05 - INFO - no milliseconds\n2024-01-02 03:04:06,000 - ERROR - \n")
    texts = spark.createDataFrame([("j", text), ("empty", ""), ("null", None)], "job string, text string")
    got = [tuple(r) for r in text_records(texts, DASHED_LINES).orderBy("record_no").collect()]
    assert got == [
        ("j", 0, None, None, "cut off\nline"),
        ("j", 1, dt.datetime(2024, 1, 2, 3, 4, 5, 678000), "INFO",
         "a - b\nmore\n\n2024-01-02 03:04:05 - INFO - no milliseconds"),
        ("j", 2, dt.datetime(2024, 1, 2, 3, 4, 6), "ERROR", "")]


def test_separator_is_taken_literally(spark):
    texts = spark.createDataFrame([("2024-01-02 03:04:05 [|] INFO [|] x",)], "text string")
    assert text_records(texts, LineLayout(" [|] ")).first().message == "x"


def test_runs_from_rotated_archived_and_damaged_files(spark):
    old = "2024-01-02 03:00:00 | INFO | a\n2024-01-02 03:00:10 | INFO | b"
    new = "tail of b\n2024-01-02 03:01:00 | INFO | c\n2024-01-02 03:02:00 | INFO | d\n"
    packed = gzip.compress(old.encode())
    files = spark.createDataFrame([
        ("logs/j/j_20240102_030000.log.1.gz", packed), ("logs/j/j_20240102_030000.log", new.encode()),
        ("logs/j/j_20240103_030000.log.1.gz", packed[:-9]), ("logs/_k/_k_20240102_030000.log.gz", packed),
        ("logs/j/k_20240102_030000.log", b"other name"), ("logs/j/j_20241302_030000.log", b"no such month"),
    ], "path string, content binary")
    got = {(r.job_dir, r.run_ts.day): tuple(r)[2:] for r in run_files(files).collect()}
    assert got == {("j", 2): (2, 0, old + "\n" + new, 50, False), ("j", 3): (1, 1, "", None, True),
                   ("_k", 2): (1, 0, old, None, False)}


def test_texts_of_many_runs_share_files(spark, out_dir):
    start = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    # Made-up job names that no folder could have.
    jobs = ["a/b =%2F+", "", "é" * 300, None]
    runs = [(job, start + dt.timedelta(hours=i)) for job in jobs for i in range(500)]
    lines = [(*run, n, f"2024-01-02 03:04:0{n},000 - INFO - {run[1]}") for run in runs for n in (2, 1)]
    write_run_texts(spark.createDataFrame(lines, "job string, run_ts timestamp_ntz, line_no int, line string"), out_dir)
    assert sum(len(files) for _, _, files in os.walk(out_dir)) <= 2 * PACKS
    got = [(r.job, r.run_ts, r.record_no, r.ts.second, r.message) for r in read_run_texts(spark, out_dir, DASHED_LINES).collect()]
    assert len(got) == len(lines) and set(got) == {(*run, n, n, str(run[1])) for run in runs for n in (1, 2)}
