"""Small text and binary expressions shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_FOUND = "<not found>"


def mask_secret(value: Column) -> Column:
    """One '*' per character of a non-empty value; '<not found>' otherwise."""
    return F.when(F.length(value) > 0, F.repeat(F.lit("*"), F.length(value))).otherwise(
        F.lit(NOT_FOUND))


def mask_columns(df, columns: list[str]):
    """``df`` with each of ``columns`` replaced by its mask, keeping only its length."""
    return df.withColumns({c: mask_secret(F.col(c)) for c in columns})


def base64_text(content: Column) -> Column:
    """Standard padded base64 of binary content on one line.

    Spark's ``base64`` breaks its output into MIME lines of 76 characters;
    the line breaks are removed here.
    """
    return F.translate(F.base64(content), "\r\n", "")
