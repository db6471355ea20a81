"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are compared through a hierarchical index: sorted by Gray rank, so
that neighbours share most bits, with the bits common to a group kept in the
node above it. A pair of groups whose common bits already differ too much is
dropped whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.components import connected_components
from opsframe.llm.text import byte_values, slices
from opsframe.session import job_output_dir, shared_dir

FANOUT = 8
# Pairs of index nodes compared in one step, which bounds the memory of a task.
STEP = 1 << 18


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; zero without words.

    A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(
        starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = sum(np.unpackbits(rows[i:i + 65536], axis=1).sum(axis=0, dtype=np.int64)
                 for i in range(0, len(rows), 65536))
    return int.from_bytes(np.packbits(2 * counts > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """One row per document: ``id`` and ``fingerprint``, the 64 bits as a long.

    Null and blank texts get fingerprint zero; a text with fewer words than a
    shingle is one shingle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                prints = np.array([fingerprint(t, shingle_words) for t in byte_values(batch.column(1))],
                                  np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["id", "fingerprint"])

    pair = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return pair.mapInArrow(run, f"id {pair.schema['id'].dataType.simpleString()}, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit word in the Gray code's order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(prints: np.ndarray, groups: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Index levels from the leaves up: bits, mask of the bits that all members share, first child.

    ``prints`` are sorted by group and Gray rank; no node holds two groups. The
    top level has one node for each group.
    """
    full = np.full(len(prints), ~np.uint64(0))
    levels = [(prints, full, np.arange(len(prints) + 1))]
    while True:
        bits, mask, _ = levels[-1]
        new_group = np.append(True, groups[1:] != groups[:-1])
        if new_group.all():
            return levels
        first = np.flatnonzero(new_group)
        inside = np.arange(len(groups)) - np.repeat(first, np.diff(np.append(first, len(groups))))
        cuts = np.flatnonzero(inside % FANOUT == 0)
        ones = np.bitwise_and.reduceat(bits & mask, cuts)
        zeros = np.bitwise_and.reduceat(~bits & mask, cuts)
        levels.append((ones, ones | zeros, np.append(cuts, len(groups))))
        groups = groups[cuts]


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        up = parent[nodes]
        if (up == nodes).all():
            return nodes
        parent[nodes] = parent[up]
        nodes = up


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def close_groups(prints: np.ndarray, groups: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint, the index of its set's first member.

    Fingerprints of one group at most ``max_distance`` bits apart are in one
    set. Input is sorted by group and Gray rank.
    """
    parent = np.arange(len(prints))
    if not len(prints):
        return parent
    levels = _levels(prints, groups)
    top = np.arange(len(levels[-1][0]))
    # Depth first, in steps of bounded size: (level, left nodes, right nodes).
    stack = [(len(levels) - 1, top[i:i + STEP], top[i:i + STEP]) for i in range(0, len(top), STEP)]
    while stack:
        level, left, right = stack.pop()
        if level == 0:
            _unite(parent, left, right)
            continue
        first = levels[level][2]
        below_bits, below_mask, _ = levels[level - 1]
        n_left, n_right = first[left + 1] - first[left], first[right + 1] - first[right]
        pairs = n_left * n_right
        at = np.repeat(np.arange(len(left)), pairs)
        k = np.arange(len(at)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        a, b = first[left][at] + k // n_right[at], first[right][at] + k % n_right[at]
        differ = np.bitwise_count((below_bits[a] ^ below_bits[b]) & below_mask[a] & below_mask[b])
        near = (a <= b) & (differ <= max_distance) & ((a < b) | (level > 1))
        a, b = a[near], b[near]
        size = STEP // FANOUT ** 2 if level > 1 else STEP
        stack += [(level - 1, a[i:i + size], b[i:i + size]) for i in range(0, len(a), size)]
    return _roots(parent, np.arange(len(parent)))


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs (``a``, ``b``) that connect every two distinct fingerprints within ``max_distance`` bits.

    The 64 bits are cut into ``max_distance + 1`` blocks; close fingerprints
    agree in one block at least, so those sharing a block meet in one task. A
    task returns a link from each member of a set to its first one, not all pairs.
    """
    blocks = max_distance + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(
            F.shiftleft("fingerprint", 64 - high), 64 - high + low).alias("bits"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
        if not got:
            return
        block, bits, prints = (np.concatenate(c) for c in zip(*got))
        prints = prints.view(np.uint64)
        order = np.lexsort((gray_rank(prints), bits, block))
        block, bits, prints = block[order], bits[order], prints[order]
        new = np.append(True, (block[1:] != block[:-1]) | (bits[1:] != bits[:-1]))
        first = close_groups(prints, np.cumsum(new), max_distance)
        linked = np.flatnonzero(first != np.arange(len(first)))
        for i in range(0, len(linked), 65536):
            part = linked[i:i + 65536]
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints[part].view(np.int64)), pa.array(prints[first[part]].view(np.int64))], ["a", "b"])

    spread = prints.select("fingerprint", F.explode(keys).alias("key"))
    return (spread.select("key.block", "key.bits", "fingerprint").repartition("block", "bits")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that the document reaches over links
    between fingerprints at most ``max_distance`` bits apart. Equal texts are
    linked, and so are all texts without words. Rows with the same id stay
    separate rows; a null id is never the smallest.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(links(distinct, max_distance))
    joined = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = joined.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents with only the one of smallest id kept from each near-duplicate group.

    Exactly one row of a group stays, also where ids repeat; one without an id
    stays only if no row of its group has one.
    """
    spark = docs.sparkSession
    # Written once, since row numbers can change when the rows are computed again.
    path = job_output_dir(spark, "numbered-documents")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    numbered = spark.read.parquet(path)
    doc = F.col("doc")
    key = F.struct(doc[id_col].isNull().alias("unnamed"), doc[id_col].alias("id"), "row")
    found = near_duplicates(numbered.select(key.alias("key"), doc[text_col].alias("text")), "key", "text",
                            shingle_words, max_distance)
    kept = found.where(F.col("id.row") == F.col("component_id.row")).select("id.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")
