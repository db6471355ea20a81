"""Log files written under their own names: contents, reruns, and reading them back."""

import glob
import gzip
import os

import pandas as pd
import pytest
from opsframe.sources.textfiles import LIST, read_text_files, write_text_files


def folder(path):
    """Every file below a folder with its bytes."""
    return {os.path.relpath(f, path): open(f, "rb").read()
            for f in glob.glob(f"{path}/**", recursive=True, include_hidden=True) if os.path.isfile(f)}


def logged(path, max_bytes):
    """The files that a rotating writer with one backup leaves, written record by record."""
    rows = pd.read_parquet(path).drop_duplicates(["job", "run_ts", "line_no"])
    files = {}
    for row in rows.sort_values(["job", "run_ts", "line_no"]).itertuples():
        name = "".join(c for c in row.job if c.isalnum() or c in "-_").strip() or "default"
        log = f"logs/{name}/{name}_{row.run_ts:%Y%m%d_%H%M%S}.log"
        text = files.setdefault(log, "")
        if row.level == "DEBUG":
            continue
        line = f"{row.ts:%Y-%m-%d %H:%M:%S} | {row.level} | {row.message}\n"
        if text and len(text.encode()) + len(line) >= max_bytes:
            files[log + ".1.gz"], text = text, ""
        files[log] = text + line
    return files


def test_files_written_across_batches(spark, out_dir):
    lines = [(f"_a/{i % 3}.txt" + ".gz" * (i % 3 == 2), i, None if i < 3 else f"é {i}") for i in range(100)]
    lines += [(".b/empty", 0, None)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        write_text_files(spark.createDataFrame(lines, "file string, n int, line string"), out_dir, ["n"])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {f: "".join(f"{line}\n" for g, _, line in lines if g == f and line) for f, _, _ in lines}
    found = {r.path: bytes(r.content) for r in read_text_files(spark, out_dir).collect()}
    assert {k: (gzip.decompress(v) if k.endswith(".gz") else v).decode() for k, v in found.items()} == want


def test_packs_give_back_their_files(spark, out_dir):
    lines = [(f"p/{i % 2}", f"f {i % 5}\n" + ".gz" * (i % 2), i, "é" * i) for i in range(50)] + [("p/0", "empty", 0, None)]
    write_text_files(spark.createDataFrame(lines, "pack string, file string, n int, line string"), out_dir, ["n"])
    assert set(folder(out_dir)) == {"p/0", "p/0" + LIST, "p/1", "p/1" + LIST}
    want = {f: "".join(f"{line}\n" for _, g, _, line in lines if g == f and line is not None) for _, f, _, _ in lines}
    found = {r.path: bytes(r.content) for r in read_text_files(spark, out_dir).collect()}
    assert {k: (gzip.decompress(v) if k.endswith(".gz") else v).decode() for k, v in found.items()} == want
