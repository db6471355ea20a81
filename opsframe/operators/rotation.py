"""Size-bounded log segments, cut as a rotating log writer cuts them.

Before a line is written, the writer starts a new segment when the current
segment is non-empty and its size in bytes plus the new line's length in
characters (newline included) reaches the limit. The size resets at every
cut, so the cut points are not a function of the running total and each
run's lines must be scanned in order. Only three integers per line reach the
scan: line number, characters and bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_segments(chars: np.ndarray, nbytes: np.ndarray, max_bytes: int,
                 new_run: np.ndarray | None = None,
                 state: tuple[int, int] = (0, 0)) -> tuple[np.ndarray, tuple[int, int]]:
    """Segment number of each line, lines given in writing order.

    ``new_run`` marks lines that start a run (numbering restarts there);
    ``state`` is the (segment, bytes) of the open segment carried in from
    earlier lines of the same run. Returns the segments and the state after
    the last line.
    """
    seg = np.empty(len(chars), dtype=np.int32)
    # Bytes before a line plus its characters rise from line to line, so a binary search finds each cut.
    before = np.concatenate([[0], np.cumsum(nbytes, dtype=np.int64)])
    reach = before[:-1] + chars
    starts = np.flatnonzero(new_run) if new_run is not None else np.empty(0, dtype=np.int64)
    bounds = np.unique(np.concatenate([[0], starts, [len(chars)]]))
    current, size = state
    for first, end in zip(bounds[:-1], bounds[1:]):
        if new_run is not None and new_run[first]:
            current, size = 0, 0
        base, open_from = before[first] - size, first
        search_from = first if size > 0 else first + 1  # an empty segment takes any line
        while True:
            cut = search_from + np.searchsorted(reach[search_from:end], max_bytes + base)
            seg[open_from:cut] = current
            if cut >= end:
                break
            current, base, open_from, search_from = current + 1, before[cut], cut, cut + 1
        size = int(before[end] - base)
    return seg, (current, size)


def assign_segments(lines: DataFrame, max_bytes: int, by: list[str], order: list[str]) -> DataFrame:
    """The ``segment`` of each line; the lines with equal columns ``by`` make one log, in the order of ``order``.

    Logs are hash-partitioned and each partition is scanned once in order,
    carrying the open segment's size across Arrow batches, so no Python call is
    made for each log.
    """
    spark = lines.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism)
    keys = list(dict.fromkeys([*by, *order]))
    sizes = (lines.select(*keys, (F.length("line") + 1).alias("chars"),
                          (F.octet_length("line") + 1).alias("nbytes"))
             .repartition(parts, *by).sortWithinPartitions(*by, *order))

    def scan(batches):
        last_key, state = None, (0, 0)
        for pdf in batches:
            if pdf.empty:
                continue
            logs = [pdf[c].to_numpy() for c in by]
            new_run = np.ones(len(pdf), dtype=bool)
            new_run[1:] = np.any([c[1:] != c[:-1] for c in logs], axis=0)
            if last_key is not None and tuple(c[0] for c in logs) == last_key:
                new_run[0] = False
            seg, state = cut_segments(pdf["chars"].to_numpy(), pdf["nbytes"].to_numpy(),
                                      max_bytes, new_run, state)
            last_key = tuple(c[-1] for c in logs)
            yield pdf[keys].assign(segment=seg)

    return sizes.mapInPandas(scan, lines.select(*keys, F.lit(0).alias("segment")).schema)


def segment_summary(lines_with_segments: DataFrame) -> DataFrame:
    """One row per segment: first and last line, lines and UTF-8 bytes."""
    return (lines_with_segments.groupBy("job", "run_ts", "segment")
            .agg(F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes")))
