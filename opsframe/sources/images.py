"""Image files read as rows: path, size, bytes and their base64 text.

Images are never decoded; the bytes are what a model request carries.
Spark's ``binaryFile`` source skips files whose names start with '_' or '.'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.text import base64_text


# File names by their ending, in either case.
IMAGE_NAMES = "*.{%s}" % ",".join(
    "".join(f"[{c}{c.upper()}]" for c in ending) for ending in ("jpg", "jpeg", "png", "gif", "bmp", "webp"))


def image_scan(spark: SparkSession, paths: str | list[str],
               glob: str = IMAGE_NAMES) -> DataFrame:
    """Image files under ``paths`` with ``size_bytes`` and one-line ``content_b64``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(paths))
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                        F.col("length").alias("size_bytes"), "content",
                        base64_text(F.col("content")).alias("content_b64"))
