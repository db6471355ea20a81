"""Scoring of texts by an n-gram model of the corpus itself.

A word's probability mixes how often it follows the two words before it, how often
it follows the last of them and how often it occurs at all. The model is spread over
the cluster: documents are gathered in blocks, whose distinct words get numbers and
counts first, frequent words the smallest numbers. Then a block asks for the counts of
its distinct triples. A task answers all blocks for its share of the triples, which it
holds as a trie of compact sorted levels: last words, the words before these, and the
words before both. As every pair ends a triple, the middle level counts the pairs.
"""

from __future__ import annotations

import io
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.llm.elias_fano import EliasFano, mapped
from opsframe.llm.text import byte_values, slices
from opsframe.session import job_output_dir

BLOCK_BYTES = 12 << 20
SHARD_TOKENS = 1 << 21
# Pseudo-counts of the overall word frequencies in each context.
PRIOR = 300.0
# Pseudo-counts of the probabilities by one word in each context of two.
PAIR_PRIOR = 30.0
# Words that make up more than this share of the corpus are frequent. Triples are dealt
# out by their last word, by the middle one if the last is frequent, and by the first if both are.
FREQUENT = 1 / 1024
# The model's probabilities, from 2^-40 to 1, have 16 bits; zero stands for none.
STEPS_PER_OCTAVE = 65534 / 40
# Stands for any first word: pairs of frequent words lie in many tries, so they are also counted as a whole.
ANY = 0


def quantised(p: np.ndarray) -> np.ndarray:
    """Probabilities as the model holds them."""
    with np.errstate(divide="ignore"):
        steps = np.maximum(np.rint(np.log2(p) * STEPS_PER_OCTAVE), -65534)
    return np.where(p > 0, np.exp2(steps / STEPS_PER_OCTAVE), 0.0)


def pack(*arrays: np.ndarray) -> bytes:
    """Whole numbers from 0 on; all their lowest bytes come first, so that small numbers take little room."""
    parts = [np.array([len(arrays)], np.int64)]
    for values in arrays:
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        cell = np.uint32 if width <= 4 else np.uint64
        planes = values.astype(cell).view(np.uint8).reshape(len(values), np.dtype(cell).itemsize)[:, :width].T
        parts += [np.array([len(values), width], np.int64), np.ascontiguousarray(planes)]
    return zstandard.compress(b"".join(part.tobytes() for part in parts), 1)


def unpack(data: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(data)
    at, arrays = 8, []
    for _ in range(int.from_bytes(data[:8], "little")):
        size, width = np.frombuffer(data, np.int64, 2, at).tolist()
        cells = np.zeros((size, 4 if width <= 4 else 8), np.uint8)
        cells[:, :width] = np.frombuffer(data, np.uint8, size * width, at + 16).reshape(width, size).T
        arrays.append(cells.view(np.uint32 if width <= 4 else np.uint64).ravel())
        at += 16 + size * width
    return arrays


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Ranges of hashes, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before."""
    new = np.ones(len(sorted_columns[0]), bool)
    new[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in sorted_columns])
    return new


def _steps(values: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Differences of values that ascend in each group; a group's first value stays as it is."""
    steps = values.copy()
    steps[1:] -= np.where(new[1:], 0, values[:-1])
    return steps


def _from_steps(steps: np.ndarray, new: np.ndarray) -> np.ndarray:
    total = np.cumsum(steps, dtype=np.int64)
    starts = np.flatnonzero(new)
    return total - np.repeat(total[starts] - steps[starts], np.diff(np.append(starts, len(steps))))


class Block:
    """Documents as positions in a sorted list of word hashes; the end of a text is a word, too."""

    END = np.uint64(xxhash.xxh3_64_intdigest(b""))

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, trained: np.ndarray, end: np.ndarray):
        self.tokens, self.lengths, self.end = tokens, lengths.astype(np.int64), int(end[0])
        self.in_training = np.repeat(trained.astype(bool), self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        # What stands before the first word is the end of another text.
        self.before = self._after_end(tokens)

    def _after_end(self, tokens: np.ndarray) -> np.ndarray:
        return np.append(tokens.dtype.type(self.end), tokens[:-1])

    def earlier(self) -> np.ndarray:
        """The word two before each token; a text's first word has an end there, too."""
        words = self._after_end(self.before)
        words[self.starts] = self.end
        return words

    @staticmethod
    def of_texts(texts: list[bytes], trained: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """The sorted hashes of all words, and what a block is made of."""
        index: dict[bytes, int] = defaultdict(itertools.count().__next__)
        own = []
        for text in texts:
            words = text.lower().split()
            words.append(b"")
            own.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
        hashes = np.frombuffer(b"".join([xxhash.xxh3_64_digest(w) for w in index]), ">u8").astype(np.uint64)
        words, rank = np.unique(hashes, return_inverse=True)
        lengths = np.array([len(o) for o in own], np.int64)
        return words, (rank[np.concatenate(own)], lengths, trained, np.searchsorted(words, [Block.END]))


class Triples:
    """The distinct triples of a block by shard, in order of their last, middle and first words."""

    def __init__(self, block: Block, numbers: np.ndarray, frequent: np.ndarray, shards: int):
        self.in_training = block.in_training
        self.span = span = np.int64(numbers.max() + 1)
        self.pairs, pair_of = np.unique(numbers[block.tokens] * span + numbers[block.before], return_inverse=True)
        pair_of = pair_of.astype(np.int32)
        last, middle = np.divmod(self.pairs, span)
        common = np.isin(last, frequent)
        both = common & np.isin(middle, frequent)
        whole = np.flatnonzero(both)
        self.triples, place = np.unique(np.concatenate([pair_of * span + numbers[block.earlier()], whole * span + ANY]),
                                        return_inverse=True)
        place = place.astype(np.int32)
        pair, first = np.divmod(self.triples, span)
        shard = np.where(both[pair], first, np.where(common, middle, last)[pair])
        shard = np.where(first == ANY, (last + middle)[pair], shard) % shards
        self.order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable").astype(np.int32)
        self.shard = shard[self.order].astype(np.int32)
        self.new_pair = _starts(self.shard, pair[self.order])
        position = np.empty_like(self.order)
        position[self.order] = np.arange(len(position), dtype=np.int32)
        # Where each token's triple is, and the triple that stands for its whole pair, or -1.
        self.of_token = position[place[:len(pair_of)]]
        wholes = np.full(len(both), -1, np.int32)
        wholes[whole] = position[place[len(pair_of):]]
        self.whole_of_token = wholes[pair_of]

    def requests(self) -> Iterator[tuple[int, bytes]]:
        whole = self.whole_of_token[self.in_training]
        counts = np.bincount(self.of_token[self.in_training], minlength=len(self.order))
        counts += np.bincount(whole[whole >= 0], minlength=len(self.order))
        for shard, part in _by_shard(self.shard):
            new = self.new_pair[part]
            pair, first = np.divmod(self.triples[self.order[part]], self.span)
            last, middle = np.divmod(self.pairs[pair[new]], self.span)
            yield shard, pack(np.diff(last, prepend=0), _steps(middle, _starts(last)),
                              np.diff(np.append(np.flatnonzero(new), len(new))), _steps(first, new), counts[part])

    def counted(self, answers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How often each token's pair and triple occur, from the answers of all shards in order."""
        pairs, triples = map(np.concatenate, zip(*map(unpack, answers)))
        by_pair = pairs[np.cumsum(self.new_pair) - 1][self.of_token]
        return np.where(self.whole_of_token < 0, by_pair, triples[self.whole_of_token]), triples[self.of_token]


class Trie:
    """Three levels of words, each sorted by the place of the word above and the word's own number."""

    def __init__(self, last: np.ndarray, middle: np.ndarray, sizes: np.ndarray, first: np.ndarray, counts: np.ndarray):
        self.span = int(max(last.max(), middle.max(), first.max())) + 1
        words, above = np.unique(last, return_inverse=True)
        pairs, above = np.unique(above * self.span + middle, return_inverse=True)
        triples, place = np.unique(np.repeat(above, sizes) * self.span + first, return_inverse=True)
        counts = np.bincount(place, counts, len(triples)).astype(np.int64)
        self.levels = [EliasFano(words), EliasFano(pairs), EliasFano(triples)]
        self.triple_counts = mapped(counts)
        self.pair_counts = mapped(np.bincount(triples // self.span, counts, len(pairs)).astype(np.int64))

    def look_up(self, last: np.ndarray, middle: np.ndarray, sizes: np.ndarray,
                first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of pairs and of their triples, all of which are in the trie."""
        words, pairs, triples = self.levels
        pair = pairs.find(words.find(last) * self.span + middle)
        triple = triples.find(np.repeat(pair, sizes) * self.span + first)
        return self.pair_counts[pair], self.triple_counts[triple]


def word_answers(shard: int, shards: int, requests: list[bytes]) -> tuple[list[bytes], int, list[int]]:
    """Numbers and total counts for each block's words, how many words were seen, and the numbers of the most frequent."""
    asked = [(np.cumsum(steps, dtype=np.uint64), counts) for steps, counts in map(unpack, requests)]
    words, place = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([a[1] for a in asked]), len(words)).astype(np.int64)
    order = np.argsort(-counts, kind="stable")
    # Shards take turns, so numbers ascend about as words get rarer.
    numbers = np.empty(len(words), np.int64)
    numbers[order] = ANY + 1 + shard + shards * np.arange(len(words))
    ends = np.cumsum([len(a[0]) for a in asked])
    return ([pack(numbers[p], counts[p]) for p in np.split(place, ends[:-1])], int((counts > 0).sum()),
            [(int(numbers[i]), int(counts[i])) for i in order[:int(1 / FREQUENT)]])


def triple_answers(requests: list[bytes]) -> list[bytes]:
    """For each block, the counts of its pairs and triples."""
    asked = []
    for last, middle, sizes, first, counts in map(unpack, requests):
        last = np.cumsum(last, dtype=np.int64)
        new = np.zeros(len(first), bool)
        new[np.cumsum(sizes, dtype=np.int64) - sizes] = True
        asked.append((last, _from_steps(middle, _starts(last)), sizes, _from_steps(first, new), counts))
    last, middle, sizes, first, counts = map(np.concatenate, zip(*asked))
    pairs, triples = Trie(last, middle, sizes, first, counts).look_up(last, middle, sizes, first)
    ends = [np.cumsum([len(a[i]) for a in asked])[:-1] for i in (0, 3)]
    return [pack(*found) for found in zip(np.split(pairs, ends[0]), np.split(triples, ends[1]))]


def make_blocks(docs: DataFrame, id_col: str, text_col: str, held_out: Column) -> DataFrame:
    """Blocks of documents: ``block``, their ``ids``, ``words`` with counts, ``data``, ``tokens`` and ``train_tokens``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in slices(whole, 1, BLOCK_BYTES):
                trained = ~np.array(batch.column(2).to_pylist(), bool)
                words, parts = Block.of_texts(byte_values(batch.column(1)), trained)
                block = Block(*parts)
                counts = np.bincount(block.tokens[block.in_training], minlength=len(words))
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), ids, pa.array([pack(np.diff(words, prepend=np.uint64(0)), counts)]),
                     pa.array([pack(*parts)]), pa.array([len(block.tokens)]), pa.array([int(counts.sum())])],
                    ["block", "ids", "words", "data", "tokens", "train_tokens"])
                number += 1

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"block long, ids array<{id_type}>, words binary, data binary, tokens long, train_tokens long")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def ask(blocks: DataFrame, requests: Callable[[dict], Iterator[tuple[int, bytes]]],
        answers: Callable[[int, list[bytes]], tuple]) -> DataFrame:
    """Send each block's requests to their shards and return what ``answers`` makes of them.

    The result has ``block``, ``shard`` and ``answer``, and for the first row of a
    shard the number of words ``seen`` and the ``top`` ones, if any.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            sent = list(requests(row))
            yield pa.RecordBatch.from_pydict({"block": [row["block"].as_py()] * len(sent), "shard": [s for s, _ in sent],
                                              "request": [r for _, r in sent]})

    top = pa.list_(pa.struct([("word", pa.int64()), ("count", pa.int64())]))

    def reply(key: tuple, table: pa.Table) -> pa.Table:
        found, seen, most = answers(key[0].as_py(), table["request"].to_pylist())
        none = [None] * (len(found) - 1)
        words = [{"word": w, "count": c} for w, c in most]
        return pa.table({"block": table["block"], "shard": table["shard"], "answer": pa.array(found, pa.binary()),
                         "seen": pa.array([seen, *none], pa.int64()), "top": pa.array([words, *none], top)})

    sent = blocks.mapInArrow(send, "block long, shard long, request binary")
    return sent.groupBy("shard").applyInArrow(
        reply, "block long, shard long, answer binary, seen long, top array<struct<word: long, count: long>>")


def by_block(answers: DataFrame, name: str) -> DataFrame:
    return answers.groupBy("block").agg(F.collect_list(F.struct("shard", "answer")).alias(name))


def in_order(answers: pa.Scalar) -> list[bytes]:
    return [a["answer"] for a in sorted(answers.as_py(), key=lambda a: a["shard"])]


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, slice]]:
    starts = np.flatnonzero(_starts(shard))
    for start, end in zip(starts.tolist(), np.append(starts[1:], len(shard)).tolist()):
        yield int(shard[start]), slice(start, end)


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its log10 probability, ``score``.

    The model learns from the documents for which ``held_out`` is not true.
    Further columns: ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens`` and ``base_score``, the log10 probability by
    word counts plus one alone. A null text is its end alone. Rows with equal ids
    are scored one by one.
    """
    spark = docs.sparkSession
    path = job_output_dir(spark, "blocks")
    make_blocks(docs, id_col, text_col, held_out).write.parquet(path)
    blocks = spark.read.parquet(path)
    sizes = blocks.agg(F.sum("tokens"), F.sum("train_tokens")).first()
    all_tokens, train_tokens = sizes[0] or 0, sizes[1] or 0
    shards = 1 + all_tokens // SHARD_TOKENS

    def ask_words(row: dict) -> Iterator[tuple[int, bytes]]:
        steps, counts = unpack(row["words"].as_py())
        words = np.cumsum(steps, dtype=np.uint64)
        for shard, part in _by_shard(_shard(words, shards)):
            yield shard, pack(np.diff(words[part], prepend=np.uint64(0)), counts[part])

    path = job_output_dir(spark, "word-counts")
    ask(blocks.select("block", "words"), ask_words,
        lambda shard, requests: word_answers(shard, shards, requests)).write.parquet(path)
    words = spark.read.parquet(path)
    vocabulary = words.agg(F.sum("seen")).first()[0] or 0
    # At most 1 / FREQUENT words can be this frequent.
    top = words.select(F.inline("top")).where(F.col("count") > train_tokens * FREQUENT).collect()
    frequent = np.array([r["word"] for r in top], np.int64)

    def read(row: dict) -> tuple[Block, np.ndarray, Triples]:
        numbers, counts = (np.concatenate(column).astype(np.int64)
                           for column in zip(*map(unpack, in_order(row["known"]))))
        block = Block(*unpack(row["data"].as_py()))
        return block, counts, Triples(block, numbers, frequent, shards)

    numbered = blocks.select("block", "ids", "data").join(by_block(words, "known"), "block")
    triples = ask(numbered, lambda row: read(row)[2].requests(),
                  lambda shard, requests: (triple_answers(requests), None, []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block, count, asked = read(row)
            pair, triple = asked.counted(in_order(row["answers"]))
            single = ((count + 1) / (train_tokens + vocabulary + 1))[block.tokens]
            follows = quantised(pair / (count[block.before] + PRIOR))
            mixed = follows + quantised(PRIOR / (count + PRIOR))[block.before] * single
            starts = block.starts
            # How often the two words before each token occur; before a text's first word, how many texts do.
            total = np.append(0, np.rint(follows * (count[block.before] + PRIOR))[:-1])
            total[starts] = count[block.end]
            mixed = (quantised(triple / 2 ** 40) * 2 ** 40 + PAIR_PRIOR * mixed) / (total + PAIR_PRIOR)
            add = lambda values: np.add.reduceat(values, starts)  # every text has its end
            yield pa.RecordBatch.from_arrays(
                [row["ids"].values, pa.array(~block.in_training[starts]), pa.array(block.lengths),
                 pa.array(add((count > 0)[block.tokens].astype(np.int64))),
                 pa.array(np.full(len(starts), train_tokens)), pa.array(add(np.log10(single))),
                 pa.array(add(np.log10(mixed)))],
                ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    return numbered.join(by_block(triples, "answers"), "block").mapInArrow(
        run, f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
             "base_score double, score double")
