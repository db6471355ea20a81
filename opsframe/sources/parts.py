"""A keyed table stored in parts, of which a change writes only those that it touches.

Rows lie in parts by ranges of their key. Each published version is a small file
that names the folder of every part, so a new version shares all unchanged parts
with the one before, and readers of few keys open few parts. New keys are the
highest, so a growing table adds parts and never has to be dealt anew.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsframe.sources.snapshots import SnapshotTable

_PART = "_part"
# A file of a part holds the rows of this many consecutive keys, so that several tasks write a large part.
FILE_KEYS = 100_000


class PartedTable(SnapshotTable):
    """A versioned table with an integer ``key``; a part holds ``width`` consecutive keys."""

    def __init__(self, spark: SparkSession, path: str, key: str = "id", width: int = 1_000_000):
        super().__init__(spark, path)
        self.key, self.width = key, width
        self._parts: dict[int, str] | None = None
        self._versions: list[set[str]] = []
        self._own: set[str] = set()

    def part_of(self, key: Column | str) -> Column:
        return F.floor(F.col(key) / self.width if isinstance(key, str) else key / self.width)

    def parts(self) -> dict[int, str]:
        """The folder of each part of the newest version, below the table's path."""
        if self._parts is None:
            last = self.latest_commit()
            self._parts = {} if last is None else dict(self.spark.read.schema("part bigint, folder string").json(
                f"{self.path}/{last['folder']}").collect())
        return self._parts

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """All rows, or those of some parts; parts that don't exist have none."""
        found = self.parts()
        if self.latest_commit() is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        schema = StructType.fromJson(self.meta()["schema"])
        folders = [f"{self.path}/{f}" for p, f in found.items() if parts is None or p in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def around(self, keys: DataFrame) -> tuple[DataFrame, dict]:
        rows = keys.where(F.col(self.key).isNotNull()).select(self.part_of(self.key).alias("part")).distinct()
        parts = [r.part for r in rows.collect()]
        return self.read(parts), {"parts": parts}

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The rows with one of these keys, from the parts that can hold them."""
        return self.around(keys)[0].join(keys.select(self.key).distinct(), self.key, "left_semi")

    def commit(self, df: DataFrame, meta: dict | Callable[[], dict] | None = None, sort_by: list[str] | None = None,
               parts: list[int] | None = None) -> int:
        """Publish a version in which ``df`` replaces all rows, or those of ``parts``."""
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        schema = json.loads(df.schema.json())
        file = F.floor(F.pmod(F.col(self.key), F.lit(self.width)) / FILE_KEYS)
        dealt = df.withColumn(_PART, self.part_of(self.key)).repartition(_PART, file).sortWithinPartitions(
            _PART, *(sort_by or [self.key]))
        dealt.write.partitionBy(_PART).parquet(f"{self.path}/{folder}")
        kept = {} if parts is None else {p: f for p, f in self.parts().items() if p not in parts}
        written = {int(name.partition("=")[2]): f"{folder}/{name}"
                   for name in self._names(f"{self.path}/{folder}") if name.startswith(f"{_PART}=")}
        now = kept | written
        last = self.latest_commit()
        version, listed = last["version"] + 1 if last else 1, f"{folder}.json"
        self._write_lines(f"{self.path}/{listed}", [{"part": p, "folder": f} for p, f in sorted(now.items())])
        self._publish(version, listed, ((meta() if callable(meta) else meta) or {}) | {"schema": schema})
        self._parts = now
        self._own |= set(written.values())
        self._versions.append(set(now.values()))
        return version

    def remove_superseded(self, keep: int) -> None:
        """Remove parts this object wrote that none of its newest ``keep`` versions has."""
        self._versions = self._versions[-max(1, keep):]
        for folder in self._own - set.union(set(), *self._versions):
            self._remove(folder)
            self._own.discard(folder)
