"""Writers with the options each export format needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV that reads back to the same values: RFC 4180 quote doubling, blanks and
# tabs kept, microsecond timestamps. A null is written as an empty unquoted
# field and '' as a quoted empty field "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Reading side of the same format. Spark turns an empty unquoted field into
# ``nullValue`` and a quoted empty field into ``emptyValue``; giving nullValue
# a marker that never occurs in text keeps the two apart.
_NULL_MARKER = "\u0000␀"
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", folders: list[str] | None = None) -> None:
    """Write ``df`` as header CSV at ``path``, with a folder for each value of the columns ``folders``.

    An existing folder is an error unless the caller asks to replace it with
    ``mode="overwrite"``; nothing here removes output on its own.
    """
    df.write.mode(mode).partitionBy(*folders or []).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with the given schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str, compression: str = "snappy",
                  mode: str = "errorifexists") -> None:
    """Write ``df`` as compressed Parquet; an empty frame still writes its schema.

    An existing folder is an error unless ``mode`` says otherwise.
    """
    df.write.mode(mode).option("compression", compression).parquet(path)
