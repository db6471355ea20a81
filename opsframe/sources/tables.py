"""Reading the Parquet tables of a dataset folder, as batches or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of the files that appear for it.

    A table is a Parquet file or a folder of Parquet files. New files dropped
    into ``<root>`` (file table) or ``<root>/<name>.parquet/`` (folder table)
    become new micro-batches.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(target).isDirectory():
        return reader.parquet(path)
    # A single-file table: watch its folder, restricted to its file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
