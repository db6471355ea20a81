"""Log files on disk: reading them back as records, and filing records as files.

The on-disk layout written by the job loggers is
``logs/<dir>/<dir>_<yyyyMMdd_HHmmss>.log``; a rotated first segment adds
``.1.gz`` and a run archived after success adds ``.gz``. ``<dir>`` is the
sanitised job name. A line is ``yyyy-MM-dd HH:mm:ss | LEVEL | message`` and
a message may continue on following lines that lack that prefix.

Files written by :func:`write_run_files` use Spark's partitioned layout instead,
``job_dir=<dir>/run_id=<yyyyMMdd_HHmmss>/part-*``, so partition pruning
reaches single jobs and runs.
"""

from __future__ import annotations

import gzip
import re
import zlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from opsframe.sources.textfiles import pack_number, read_text_files, write_text_files

PATH_PATTERN = r"^logs/([^/]+)/\1_([0-9]{8}_[0-9]{6})\.log(\.1\.gz|\.gz)?\z"
# Layout written by write_run_files: .../job_dir=<dir>/run_id=<stamp>/part-*.txt[.gz]
PARTITIONED_PATTERN = r"(?:^|/)job_dir=([^/]+)/run_id=([0-9]{8}_[0-9]{6})/part-[^/]*?(\.gz)?\z"
RECORD_START = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \| [A-Z]+ \| "
RECORD_PATTERN = (r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) \| "
                  r"([A-Z]+) \| (.*)\z")


@dataclass(frozen=True)
class LineLayout:
    """How a record starts in a log file: its time, then separator, level and separator.

    ``time_pattern`` is the regular expression of a time written in ``time_format``.
    """

    separator: str = " | "
    time_format: str = "yyyy-MM-dd HH:mm:ss"
    time_pattern: str = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

    @property
    def start(self) -> str:
        """Pattern of a record's start, time and level being groups 1 and 2."""
        sep = re.sub(r"([^\w ])", r"\\\1", self.separator)
        return rf"({self.time_pattern}){sep}([A-Z]+){sep}"


# The layout of Python's logging with "%(asctime)s - %(levelname)s - %(message)s".
DASHED_LINES = LineLayout(" - ", "yyyy-MM-dd HH:mm:ss,SSS",
                          r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}")

KIND_ORDER = {"rotated": 0, "current": 1, "archived": 1, "other": 2}


def path_fields(path_col: str = "path", layout: str = "loggers") -> list:
    """``job_dir``, ``run_ts`` and ``kind`` read from a log file path.

    ``layout`` is ``"loggers"`` for ``logs/<dir>/<dir>_<stamp>.log[.1.gz|.gz]``
    or ``"partitioned"`` for the folders written by :func:`write_run_files`,
    where a run's part files are all of kind 'current' (or 'archived' when
    gzipped).
    """
    p = F.col(path_col)
    pattern = PATH_PATTERN if layout == "loggers" else PARTITIONED_PATTERN
    matches = p.rlike(pattern)
    suffix = F.regexp_extract(p, pattern, 3)
    kind = (F.when(~matches, "other").when(suffix == "", "current")
            .when(suffix == ".1.gz", "rotated").otherwise("archived"))
    stamp = F.regexp_extract(p, pattern, 2)
    run_ts = F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz")
    return [F.when(matches, F.regexp_extract(p, pattern, 1)).alias("job_dir"),
            F.when(matches, run_ts).alias("run_ts"), kind.alias("kind")]


def file_inventory(files: DataFrame) -> DataFrame:
    """One row per file with job folder, run and kind read from its path."""
    return files.select("path", *path_fields(), "length", "modified_at")


@F.pandas_udf(BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompress gzip members; damaged or cut-off content fails the job rather than losing its records."""
    return content.map(lambda b: None if b is None else gzip.decompress(b))


@F.pandas_udf(BinaryType())
def gunzip_or_null(content: pd.Series) -> pd.Series:
    """Decompress gzip members; content that can't be read to its end becomes null."""
    def read(data):
        try:
            return None if data is None else gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return None
    return content.map(read)


def file_text(files: DataFrame) -> DataFrame:
    """Add ``text``: file content as UTF-8, gzip content decompressed first.

    Only the content of ``.gz`` files is handed to Python; other rows pass a
    null there and are decoded on the JVM.
    """
    is_gz = F.col("path").endswith(".gz")
    raw = F.coalesce(gunzip(F.when(is_gz, F.col("content"))),
                     F.when(~is_gz, F.col("content")))
    return files.withColumn("text", F.make_valid_utf8(raw.cast("string")))


def scan_log_files(files: DataFrame, layout: str = "loggers") -> DataFrame:
    """Records of log files ``(path, content)``, multi-line messages kept whole.

    ``line_no`` counts the records of each run from 1, the rotated first
    segment before the rest and part files in name order. Files are the unit
    of work: each file is decompressed and split into records where it is
    read, then the files of a run meet in one shuffle so that the record counts
    of its earlier files give each file its first line number; the logger
    layout has at most two files per run.
    """
    # A Python step reports no output partitioning, so decoding runs before
    # the one shuffle, the numbering window's.
    run_key = ["job_dir", "run_ts", "_other"]
    meta = (files.select("path", "content", *path_fields(layout=layout))
            .withColumn("_other", F.when(F.col("kind") == "other", F.col("path"))))
    t = file_text(meta).drop("content")
    body = F.regexp_replace("text", r"\n\z", "")
    pieces = F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, rf"\n(?={RECORD_START})"))
    t = t.withColumn("records", pieces).drop("text")
    kind_rank = (F.when(F.col("kind") == "rotated", 0).when(F.col("kind") == "other", 2)
                 .otherwise(1))
    before = (Window.partitionBy(*run_key).orderBy(kind_rank, F.col("path"))
              .rowsBetween(Window.unboundedPreceding, -1))
    t = t.withColumn("offset", F.coalesce(F.sum(F.size("records")).over(before), F.lit(0)))
    recs = t.select("job_dir", "run_ts", "path", "offset",
                    F.posexplode("records").alias("pos", "rec"))
    ok = F.col("rec").rlike(RECORD_PATTERN)
    ts = F.try_to_timestamp(F.regexp_extract("rec", RECORD_PATTERN, 1),
                            F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return recs.select(
        "job_dir", "run_ts", (F.col("offset") + F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, F.regexp_extract("rec", RECORD_PATTERN, 2)).alias("level"),
        F.when(ok, F.regexp_extract("rec", RECORD_PATTERN, 3)).otherwise(F.col("rec"))
        .alias("message"),
        "path")


def read_log_dir(spark: SparkSession, logs_root: str) -> DataFrame:
    """Files under a ``logs`` folder as ``(path, modified_at, length, content)``.

    Paths are given relative to the folder's parent, as ``logs/<dir>/<file>``.
    Spark's file sources skip names starting with '_' or '.', which are legal
    job folder names, so such folders must be passed explicitly.
    """
    root = logs_root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root))
    rel = F.regexp_replace(F.col("path"), r"^.*?/logs/", "logs/")
    return files.select(rel.alias("path"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                        F.col("length"), F.col("content"))


def run_file(job_dir: str = "job_dir", run_id: str = "run_id", segment: Column | int = 0,
             zipped: Column | bool = False) -> Column:
    """The file of a run, or of one of its segments, in the partitioned layout."""
    part = F.format_string("job_dir=%s/run_id=%s/part-%08d.txt", job_dir, run_id, F.lit(segment))
    return F.when(F.lit(zipped), F.concat(part, F.lit(".gz"))).otherwise(part)


def write_run_files(lines: DataFrame, out: str, replace: bool = False) -> None:
    """File lines ``(job_dir, run_id, line_no, line)`` as one text file per run.

    A folder that holds anything is an error unless ``replace`` is set; writing the same
    runs again then leaves the same files.
    """
    write_text_files(lines.select(run_file().alias("file"), "line_no", "line"), out, ["line_no"], replace)


def text_records(texts: DataFrame, layout: LineLayout = LineLayout()) -> DataFrame:
    """Split each row's ``text`` into ``record_no``, ``ts``, ``level`` and ``message``; other columns are kept.

    Lines that don't start a record belong to the message before them. What stands before the first record becomes
    record 0, without time and level.
    """
    body = F.regexp_replace("text", r"\n\z", "")
    first = F.when(F.col("_body").rlike("^" + layout.start), 1).otherwise(0)
    keep = [c for c in texts.columns if c != "text"]
    pieces = (texts.where(F.length("text") > 0).withColumn("_body", body)
              .select(*keep, first.alias("_first"), F.posexplode(F.split("_body", rf"\n(?={layout.start})"))))
    pattern = rf"(?s)^{layout.start}(.*)\z"
    is_record = F.col("record_no") > 0
    time = F.try_to_timestamp(F.regexp_extract("col", pattern, 1), F.lit(layout.time_format)).cast("timestamp_ntz")
    return (pieces.withColumn("record_no", (F.col("pos") + F.col("_first")).cast("bigint"))
            .select(*keep, "record_no", F.when(is_record, time).alias("ts"),
                    F.when(is_record, F.regexp_extract("col", pattern, 2)).alias("level"),
                    F.when(is_record, F.regexp_extract("col", pattern, 3)).otherwise(F.col("col")).alias("message")))


def write_run_texts(lines: DataFrame, path: str) -> None:
    """File lines ``(job, run_ts, line_no, line)`` as one text per run, for :func:`read_run_texts`.

    Texts lie in packs, as there can be millions of short ones.
    """
    def part(name: str) -> Column:
        return F.concat(F.lit(name), F.coalesce(F.concat(F.lit("="), F.url_encode(F.col(name).cast("string"))), F.lit("")))

    file = F.concat(part("job"), F.lit("/"), part("run_ts"))
    pack = F.concat(F.lit("runs/"), pack_number("job", "run_ts"), F.lit(".txt"))
    write_text_files(lines.select(pack.alias("pack"), file.alias("file"), "line_no", "line"), path, ["line_no"])


def read_run_texts(spark: SparkSession, path: str, layout: LineLayout = LineLayout()) -> DataFrame:
    """Records of the logs that :func:`write_run_texts` wrote, with their ``job`` and ``run_ts``."""
    def value(name: str) -> Column:
        pattern = rf"(?:^|/){name}=([^/]*)"
        return F.when(F.col("path").rlike(pattern), F.url_decode(F.regexp_extract("path", pattern, 1)))

    files = read_text_files(spark, path).select(
        F.col("content").cast("string").alias("text"), value("job").alias("job"),
        value("run_ts").cast("timestamp_ntz").alias("run_ts"))
    return text_records(files, layout)


def run_files(files: DataFrame) -> DataFrame:
    """Each run's log put together again from its rotated, archived and current file.

    ``damaged`` counts gzip files that can't be read to their end; they add no text. ``gap_s`` is the time between
    the last record of the rotated segment and the first of the current file. A run has at most three files, so
    grouping them gathers no more than the run's own text.
    """
    named = (files.select("path", "content", F.regexp_extract("path", PATH_PATTERN, 3).alias("suffix"),
                          *path_fields()).where(F.col("run_ts").isNotNull()))
    is_gz = F.col("suffix") != ""
    data = F.coalesce(gunzip_or_null(F.when(is_gz, F.col("content"))), F.when(~is_gz, F.col("content")))
    texts = named.withColumn("text", F.make_valid_utf8(data.cast("string"))).drop("content")

    start = LineLayout().start
    rotated, current = F.col("suffix") == ".1.gz", F.col("suffix") == ""

    def seconds(found):
        return F.unix_seconds(F.try_to_timestamp(found, F.lit(LineLayout().time_format)))

    last_time = seconds(F.regexp_extract("text", rf"(?s)^(?:.*\n)?{start}", 1))
    first_time = seconds(F.regexp_extract("text", rf"(?:^|\n){start}", 1))
    rank = F.when(rotated, 0).when(is_gz, 1).otherwise(2)
    runs = texts.groupBy("job_dir", "run_ts").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(is_gz & F.col("text").isNull()).alias("damaged"),
        F.array_sort(F.collect_list(F.when(F.col("text").isNotNull(), F.struct(rank.alias("rank"), "text")))).alias("_t"),
        (F.max(F.when(current, first_time)) - F.max(F.when(rotated, last_time))).alias("gap_s"),
        (F.bool_or(rotated) & ~F.bool_or(current)).alias("current_missing"))

    def ended(part, i):
        unfinished = (i < F.size("_t") - 1) & (part["text"] != "") & ~part["text"].endswith("\n")
        return F.when(unfinished, F.concat(part["text"], F.lit("\n"))).otherwise(part["text"])

    return runs.select("job_dir", "run_ts", "files", "damaged",
                       F.array_join(F.transform("_t", ended), "").alias("text"), "gap_s", "current_missing")
