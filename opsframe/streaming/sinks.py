"""Idempotent ``foreachBatch`` sinks that publish versioned snapshots.

Structured Streaming may run a micro-batch again after a failure. Every
sink here records the id of the last batch it committed with the snapshot
and ignores batches at or below it, so each batch takes effect exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from opsframe.sources.snapshots import SnapshotTable


def upsert_sink(table: SnapshotTable, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """Sink for update-mode output: each batch row replaces the row of its key."""
    def write(batch: DataFrame, batch_id: int) -> None:
        meta = table.meta()
        if meta.get("last_batch_id") is not None and batch_id <= meta["last_batch_id"]:
            return
        if table.exists():
            merged = table.read().join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        else:
            merged = batch
        table.commit(merged, meta={**meta, "last_batch_id": batch_id}, sort_by=keys)
    return write
