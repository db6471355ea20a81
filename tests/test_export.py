from __future__ import annotations

import os

import pytest


def test_csv_keeps_nulls_blanks_quotes_and_breaks(spark, out_dir):
    from opsframe.sources.files import read_csv, write_csv
    # Made-up values chosen to stress quoting, blanks and line breaks.
    rows = [(1, None, " a ", "q\"x,y"), (2, "", "\t", "line\r\nbreak"), (3, "\\N", "é ü", "")]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string")
    write_csv(df, f"{out_dir}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{out_dir}/csv", df.schema).collect())) == rows
