"""Versioned table snapshots on shared storage.

Parquet files cannot be updated in place, so a table that changes is kept as
a series of immutable snapshot folders plus a commit log. A change is
published by first writing its snapshot folder completely and then appending
one row to the log; readers only see folders named in the log, so a job that
dies half-way leaves the published table untouched. Each commit records small
metadata such as an id high-water mark or the last streaming batch applied.
One writer per table is assumed.

A long-running writer (a stream committing every micro-batch) leaves one folder
per batch behind. ``remove_superseded`` deletes old ones on request, when no
reader holds them any more, and only those that the same table object wrote.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version bigint, folder string, committed_at string, meta string"


class SnapshotTable:
    """A keyed table stored as versioned Parquet snapshots under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_commits"
        self._latest: dict | None = None
        self._written: list[str] = []

    def _located(self, path: str) -> tuple:
        """The file system that holds a path, and the path as an object of it."""
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), target

    def _exists(self, path: str) -> bool:
        files, target = self._located(path)
        return files.exists(target)

    def _names(self, path: str) -> list[str]:
        files, target = self._located(path)
        return [status.getPath().getName() for status in files.listStatus(target)]

    def _write_lines(self, path: str, rows: list[dict]) -> None:
        """Write a few rows as one JSON file, which appears under its name when it is complete."""
        files, target = self._located(path)
        _, unfinished = self._located(f"{path.rpartition('/')[0]}/_{path.rpartition('/')[2]}")
        stream = files.create(unfinished, False)
        stream.write("".join(json.dumps(row) + "\n" for row in rows).encode())
        stream.close()
        if not files.rename(unfinished, target):
            raise OSError(f"cannot write {path}")

    def _remove(self, folder: str) -> None:
        files, target = self._located(f"{self.path}/{folder}")
        files.delete(target, True)

    def _log(self) -> DataFrame | None:
        if not self._exists(self.log_path):
            return None
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)
        except Exception as err:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def latest_commit(self) -> dict | None:
        """The newest published version; cached, since this object is the only writer."""
        if self._latest is not None:
            return self._latest
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).limit(1).collect()
        if not row:
            return None
        self._latest = {"version": row[0]["version"], "folder": row[0]["folder"],
                        "meta": json.loads(row[0]["meta"] or "{}")}
        return self._latest

    def exists(self) -> bool:
        return self.latest_commit() is not None

    def meta(self) -> dict:
        commit = self.latest_commit()
        return commit["meta"] if commit else {}

    def read(self) -> DataFrame:
        commit = self.latest_commit()
        if commit is None:
            raise FileNotFoundError(f"no committed snapshot under {self.path}")
        return self.spark.read.parquet(f"{self.path}/{commit['folder']}")

    def around(self, keys: DataFrame) -> tuple[DataFrame, dict]:
        """The rows that a change of ``keys`` has to read and write again, and what to tell :meth:`commit` of them.

        Here these are all rows.
        """
        return self.read(), {}

    def commit(self, df: DataFrame, meta: dict | Callable[[], dict] | None = None,
               sort_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and publish it; returns the version.

        ``meta`` can be a function, which is called once the rows are written.

        ``sort_by`` orders rows within each file so Parquet min/max statistics
        let key lookups skip row groups.
        """
        last = self.latest_commit()
        version = (last["version"] + 1) if last else 1
        folder = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        self._publish(version, folder, (meta() if callable(meta) else meta) or {})
        self._written.append(folder)
        return version

    def _publish(self, version: int, folder: str, meta: dict) -> None:
        self._write_lines(f"{self.log_path}/v{version:08d}-{uuid.uuid4().hex[:8]}.json", [{
            "version": version, "folder": folder, "committed_at": datetime.now(timezone.utc).isoformat(),
            "meta": json.dumps(meta, sort_keys=True)}])
        self._latest = {"version": version, "folder": folder, "meta": meta}

    def history(self) -> DataFrame:
        """All published versions: version, folder, committed_at and meta (JSON)."""
        log = self._log()
        return self.spark.createDataFrame([], _LOG_SCHEMA) if log is None else log

    def remove_superseded(self, keep: int) -> None:
        """Remove folders this object wrote, but for its newest ``keep`` (at least one)."""
        while len(self._written) > max(1, keep):
            self._remove(self._written.pop(0))
