"""Documents ranked for each query by the rarity of the words they share.

Documents become sparse vectors over the queries' words, and a document's score is
its inner product with a query. Tasks search the vectors they read through a ball
tree: a ball whose centre and radius show that none of its documents reaches a
query's current k-th best score is left out whole. Leaves are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.llm.text import byte_values, slices
from opsframe.session import job_output_dir

# Queries times their distinct words searched for at a time, which bounds the memory of a task.
BLOCK_CELLS = 1 << 22
# Rows and word counts of one ball tree, and rows of one of its leaves.
SHARD_ROWS, SHARD_ENTRIES = 1 << 13, 1 << 22
LEAF_ROWS = 128
# Tasks whose best rows are compared with each other before those of all tasks are.
TASKS_TOGETHER = 64

# Words are runs of letters and digits; bytes of other alphabets count as letters.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8, A-Z in lower case."""
    return text.translate(_LOWER).split()


class Rows:
    """Sparse vectors of whole numbers: row ``i`` has ``values`` at ``terms`` from ``starts[i]`` on."""

    def __init__(self, lengths: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self.terms, self.values = terms, values
        self.row = np.repeat(np.arange(len(lengths)), lengths)

    def take(self, rows: np.ndarray) -> Rows:
        lengths = (self.starts[1:] - self.starts[:-1])[rows]
        at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(
            self.starts[rows], lengths)
        return Rows(lengths, self.terms[at], self.values[at])

    def __len__(self) -> int:
        return len(self.starts) - 1

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.values * vector[self.terms], len(self))

    def total(self, width: int) -> np.ndarray:
        return np.bincount(self.terms, self.values, width)

    def largest(self, width: int) -> np.ndarray:
        """The largest value of each term; zero if a term is in no row."""
        found = np.zeros(width)
        np.maximum.at(found, self.terms, self.values.astype(float))
        return found

    def norms(self) -> np.ndarray:
        """Squared lengths."""
        return np.bincount(self.row, self.values.astype(float) ** 2, len(self))


class BallTree:
    """Nested balls around sparse rows, halved along the line between two distant rows."""

    def __init__(self, rows: Rows, width: int):
        self.width, self.nodes, self.leaves = width, [], {}
        if len(rows):
            self._split(rows, np.arange(len(rows)))

    def _split(self, rows: Rows, members: np.ndarray) -> int:
        centre = rows.total(self.width) / len(rows)
        apart = np.maximum(rows.norms() - 2 * rows.times(centre) + centre @ centre, 0)
        # What rounding can have taken from the squared distance is added to it.
        radius = math.sqrt(apart.max() + 1e-9 * (rows.norms().max() + centre @ centre) + 1e-6)
        at = len(self.nodes)
        self.nodes.append((centre, radius, rows.largest(self.width), None))
        if len(rows) <= LEAF_ROWS or apart.max() == 0:
            self.leaves[at] = rows, members
            return at
        ends = [rows.take(np.array([np.argmax(apart)])).total(self.width)]
        ends.append(rows.take(np.array([np.argmax(rows.norms() - 2 * rows.times(ends[0]))])).total(self.width))
        order = np.argsort(rows.times(ends[0] - ends[1]), kind="stable")
        halves = [np.sort(order[:len(order) // 2]), np.sort(order[len(order) // 2:])]
        self.nodes[at] = (*self.nodes[at][:3], tuple(self._split(rows.take(half), members[half]) for half in halves))
        return at


class Best:
    """The ``k`` best documents of each query so far; equal scores rank by smaller id, null ids last."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in range(queries)]
        # A score of zero is no match.
        self.least = np.ones(queries, np.int64)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        scores, ids, unnamed = (np.concatenate(c) for c in zip(self.found[query], (scores, ids, unnamed)))
        order = np.lexsort((ids, unnamed, -scores))[:self.k]
        self.found[query] = scores[order], ids[order], unnamed[order]
        if len(order) == self.k:
            self.least[query] = scores[order[-1]]


def search(tree: BallTree, queries: np.ndarray, ids: np.ndarray, unnamed: np.ndarray, best: Best) -> int:
    """Update ``best`` with the rows of a tree; returns how many rows were scored, summed over queries."""
    if not tree.nodes:
        return 0
    norms = np.sqrt((queries ** 2).sum(axis=1))[:, None]
    centres, largest = (np.stack(c) for c in ([n[0] for n in tree.nodes], [n[2] for n in tree.nodes]))
    reach = np.array([radius for _, radius, _, _ in tree.nodes])
    # A query has few words, so a ball often reaches far in directions that do not matter to it. No row scores
    # more than the largest values of its ball together. The last terms outweigh any rounding of the others.
    bounds = np.minimum(queries @ centres.T + norms * reach, queries @ largest.T)
    bounds += 1e-9 * norms * (np.sqrt((largest ** 2).sum(axis=1)) + reach) + 1e-6
    scored = 0
    for query, bound in enumerate(bounds):
        asked = queries[query]
        waiting = [(-bound[0], 0)]
        while waiting and -waiting[0][0] >= best.least[query]:
            node = heapq.heappop(waiting)[1]
            children = tree.nodes[node][3]
            if children:
                for child in children:
                    heapq.heappush(waiting, (-bound[child], child))
                continue
            rows, members = tree.leaves[node]
            scored += len(rows)
            scores = rows.times(asked)
            if scores.max(initial=0) >= 2.0 ** 53:  # where doubles stop being exact
                exact = np.zeros(len(rows), np.int64)
                np.add.at(exact, rows.row, rows.values * asked.astype(np.int64)[rows.terms])
                scores = exact
            scores = scores.astype(np.int64)
            good = np.flatnonzero(scores >= best.least[query])
            if len(good):
                best.add(query, scores[good], ids[members[good]], unnamed[members[good]])
    return scored


def _counted(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_words`` and the queries' words (``terms``, ``counts``) of each document that has words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                sizes, lengths, found = [], [0], []
                for text in byte_values(batch.column(1)):
                    all_words = words(text)
                    known = np.array([t for t in map(vocabulary.get, all_words) if t is not None], np.int32)
                    terms, counts = np.unique(known, return_counts=True)
                    sizes.append(len(all_words))
                    lengths.append(len(terms))
                    found.append((terms, counts))
                ends = pa.array(np.cumsum(lengths), pa.int32())
                terms, counts = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))],
                    ["id", "n_words", "terms", "counts"])

    pair = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return pair.mapInArrow(run, "id long, n_words long, terms array<int>, counts array<int>").where("n_words > 0")


def _ranked(counted: DataFrame, weights: list[int], queries: list[list[int]], k: int, n_docs: int,
            n_words: int) -> DataFrame:
    """``query``, ``task``, ``id`` and ``score`` of the ``k`` best documents that each task reads."""
    def shard(batches: list[pa.RecordBatch], asked: np.ndarray, best: Best) -> None:
        table = pa.Table.from_batches(batches).combine_chunks()
        terms, counts = (table[c].chunk(0) for c in ("terms", "counts"))
        lengths = np.diff(terms.offsets.to_numpy())
        counts = counts.flatten().to_numpy().astype(np.int64)
        longer = 75 + 25 * table["n_words"].to_numpy() * n_docs // n_words
        values = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(longer, lengths))
        tree = BallTree(Rows(lengths, terms.flatten().to_numpy(), values), len(weights))
        unnamed = table["id"].is_null().to_numpy()
        search(tree, asked, table["id"].fill_null(0).to_numpy(), unnamed, best)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.zeros((len(queries), len(weights)))
        for vector, terms in zip(asked, queries):
            np.add.at(vector, terms, np.take(weights, terms))
        best, held, rows, entries = Best(len(queries), k), [], 0, 0
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                held.append(batch)
                rows += batch.num_rows
                entries += len(batch.column(2).flatten())
                if rows >= SHARD_ROWS or entries >= SHARD_ENTRIES:
                    shard(held, asked, best)
                    held, rows, entries = [], 0, 0
        if rows:
            shard(held, asked, best)
        task = TaskContext.get().partitionId() // TASKS_TOGETHER
        for query, (scores, ids, unnamed) in enumerate(best.found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), query, np.int32)), pa.array(np.full(len(ids), task, np.int32)),
                 pa.array(ids, mask=unnamed), pa.array(scores)], ["query", "task", "id", "score"])

    return counted.mapInArrow(run, "query int, task int, id long, score long")


def _blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Queries with their words in blocks of bounded size; one with very many words is a block of its own."""
    block, vocabulary = [], set()
    for name, text in queries.select(id_col, text_col).toLocalIterator():
        found = words((text or "").encode())
        if block and (len(block) + 1) * len(vocabulary.union(found)) > BLOCK_CELLS:
            yield block
            block, vocabulary = [], set()
        block.append((name, found))
        vocabulary.update(found)
    if block:
        yield block


def rank(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
         query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``k`` best documents for each row of ``queries``.

    A query's word counts floor(1000 * ln((2N + 2) / (2df + 1))), where ``df`` of the
    ``N`` documents with words have it, times a share that grows with its count in
    the document and falls with the document's length. Repeated words of a query
    count again. Equal scores rank by smaller id; documents without an id come last
    among them. Rows with equal ids are ranked each on its own, among documents and
    queries alike. Texts that are null or without words match nothing.

    All documents are read once for each block of queries.
    """
    spark = docs.sparkSession
    id_type = queries.schema[query_id_col].dataType.simpleString()
    results = [spark.createDataFrame([], f"query_id {id_type}, rank int, id long, score long")]
    for block in _blocks(queries, query_id_col, query_text_col):
        vocabulary = {word: i for i, word in enumerate(sorted({w for _, found in block for w in found}))}
        if not vocabulary:
            continue
        path = job_output_dir(spark, "query-words")
        _counted(docs, vocabulary, id_col, text_col).write.parquet(path)
        counted = spark.read.parquet(path)
        n_docs, n_words = counted.agg(F.count("*"), F.sum("n_words")).first()
        if not n_docs:
            continue
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1)))
                   for i in range(len(vocabulary))]
        best = _ranked(counted, weights, [[vocabulary[w] for w in found] for _, found in block], k, n_docs, n_words)
        order = [F.desc("score"), F.asc_nulls_last("id")]
        for group in (["query", "task"], ["query"]):
            best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(
                F.col("rank") <= k)
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"query int, query_id {id_type}")
        results.append(best.join(names, "query").select("query_id", "rank", "id", "score"))
    union = results[0]
    for result in results[1:]:
        union = union.unionByName(result)
    return union
