"""Exact nearest vectors by inner product.

Candidates are dealt to shards and queries to blocks of bounded size, and each
shard meets each block in one task. There a ball tree over the shard is searched
branch first by the largest inner product that a ball can hold, and balls that
cannot reach a query's current k-th best score are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHARD_ROWS = 1 << 14
LEAF_ROWS = 256
# Below every score, and still with a negative in 64 bits.
NONE = np.iinfo(np.int64).min + 1


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column as whole numbers held in doubles; short rows end in zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), max(lengths, default=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows, cut to 64 bits if they are larger."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(width, 1) < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = whole(a) @ whole(b).T if width else np.zeros((len(a), len(b)), object)
    return np.clip(exact, int(NONE) + 1, 2**63 - 1).astype(np.int64)


class BallTree:
    """Nested balls around rows, halved along their widest direction."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray):
        self.rows, self.ids, self.nodes = rows, ids, []
        self.order = np.arange(len(rows))
        if len(rows):
            self._split(0, len(rows))
        self.rows, self.ids = rows[self.order], ids[self.order]

    def _split(self, start: int, end: int) -> int:
        part = self.rows[self.order[start:end]]
        centre = part.mean(axis=0)
        radius = float(np.sqrt(((part - centre) ** 2).sum(axis=1)).max())
        at = len(self.nodes)
        self.nodes.append([centre, radius, start, end, None])
        if end - start > LEAF_ROWS and radius > 0:
            axis = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
            self.order[start:end] = self.order[start:end][np.argsort(part[:, axis], kind="stable")]
            middle = (start + end) // 2
            self.nodes[at][4] = (self._split(start, middle), self._split(middle, end))
        return at


class Search:
    """The best ``k`` rows of a tree for each query, from a known lowest k-th score on."""

    def __init__(self, tree: BallTree, queries: np.ndarray, own: np.ndarray, k: int, least: np.ndarray):
        width = max(tree.rows.shape[1], queries.shape[1])
        self.tree, self.own, self.queries = tree, own, queries
        self.wide = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))[:, :tree.rows.shape[1]]
        self.norms = np.sqrt((self.wide ** 2).sum(axis=1))
        self.scores = np.full((len(queries), k), NONE)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.least = least.copy()
        if tree.nodes and len(queries):
            self._visit(0, np.arange(len(queries)))

    def _bound(self, node: int, asked: np.ndarray) -> np.ndarray:
        centre, radius = self.tree.nodes[node][:2]
        bound = self.wide[asked] @ centre + self.norms[asked] * radius
        return bound + 1e-9 * (np.abs(bound) + self.norms[asked] * (radius + np.sqrt(centre @ centre))) + 1e-6

    def _visit(self, node: int, asked: np.ndarray) -> None:
        children = self.tree.nodes[node][4]
        if children is None:
            self._scan(*self.tree.nodes[node][2:4], asked)
            return
        bounds = [self._bound(child, asked) for child in children]
        left_first = bounds[0] >= bounds[1]
        for first, chosen in ((0, left_first), (1, ~left_first)):
            for side in (first, 1 - first):
                # What was found meanwhile may rule the second ball out.
                open_ = chosen & (bounds[side] >= self.least[asked])
                if open_.any():
                    self._visit(children[side], asked[open_])

    def _scan(self, start: int, end: int, asked: np.ndarray) -> None:
        scores = products(self.queries[asked], self.tree.rows[start:end])
        ids = self.tree.ids[start:end]
        scores[self.own[asked, None] == ids] = NONE
        better = ((scores >= self.least[asked, None]) & (scores > NONE)).any(axis=1)
        asked, scores = asked[better], scores[better]
        scores = np.concatenate([self.scores[asked], scores], axis=1)
        ids = np.concatenate([self.ids[asked], np.broadcast_to(ids, (len(asked), end - start))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[asked] = np.take_along_axis(scores, best, axis=1)
        self.ids[asked] = np.take_along_axis(ids, best, axis=1)
        self.least[asked] = np.maximum(self.least[asked], self.scores[asked, -1])


def _search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Best rows of each cell: ``rows`` and ``queries`` with equal ``shard`` and ``block``."""
    def run(key: tuple, found: pa.Table, asked: pa.Table) -> pa.Table:
        own, ids = (t["id"].to_numpy() for t in (asked, found))
        search = Search(BallTree(matrix(found["vector"]), ids), matrix(asked["vector"]), own, k,
                        asked["least"].to_numpy())
        query, rank = np.nonzero(search.scores > NONE)
        return pa.table({"query_id": own[query], "id": search.ids[query, rank], "score": search.scores[query, rank]})

    return rows.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(
        run, "query_id long, id long, score long")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding", scale: float = 1024.0) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``k`` best vectors for each query.

    Components count as floor(scale * x). Equal scores rank by smaller id, and a
    query is not compared with vectors of its own id. Vectors that are null or hold
    a null or non-finite component take no part; missing components are zeros.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        doubles = df.select(F.col(id_col).cast("long").alias("id"),
                            F.col(vector_col).cast(T.ArrayType(T.DoubleType())).alias("vector"))
        whole = F.transform("vector", lambda x: F.rint(x * scale) - F.when(F.rint(x * scale) > x * scale, 1.0).otherwise(0.0))
        return doubles.where("id is not null and vector is not null").where(finite).withColumn("vector", whole)

    rows, asked = usable(vectors), usable(queries)
    shards, blocks = (1 + df.count() // SHARD_ROWS for df in (rows, asked))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    least = F.lit(int(NONE)).cast("long")
    if shards > 1:
        # One shard's k-th best score is where the search of all others starts.
        home = asked.withColumns({"shard": F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)), "least": least})
        reached = _search(rows, home, k).groupBy("query_id").agg(
            F.when(F.count("*") == k, F.min("score")).alias("least"))
        asked = asked.join(reached, asked.id == reached.query_id, "left").select(
            "id", "vector", "block", F.coalesce("least", least).alias("least"))
    else:
        asked = asked.withColumn("least", least)
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return _search(rows, asked, k).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
