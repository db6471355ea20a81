"""Packing of tokenized documents into training sequences of one length.

All documents form one stream of tokens, cut every ``length`` tokens: only the
last sequence is shorter. A first pass writes the tokens with their place inside
their partition; prefix sums over the partitions' totals then turn these places
into positions in the whole stream.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opsframe.llm.text import BLANK_AFTER_WORD, SPACES, slices
from opsframe.session import job_output_dir

# Words whose tokens a worker remembers. The first ones seen stay, among which are the frequent ones.
MAX_WORDS = 1 << 20
# Words tokenized in one call.
TOGETHER = 256


class WordTokens(dict):
    """Token ids, as little-endian 32-bit integers, of a blank and the word behind it.

    A text's tokens are those of its words.
    """

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        # The names of special tokens are ordinary text in a document.
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level vocabularies write a blank as this letter, so a token that begins with it begins a word.
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.passing: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        return self.passing[word]

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: set[str]) -> None:
        """Tokenize words; those beyond the memory's size are remembered until the next call."""
        # White space at the edges of a word could merge with the blank before the next one.
        plain = [w for w in words if w and w == w.strip() and " " not in w]
        found = {w: self.ids(" " + w).tobytes() for w in words.difference(plain)}
        for i in range(0, len(plain), TOGETHER):
            part = plain[i:i + TOGETHER]
            ids = self.ids(" " + " ".join(part))
            edges = [*(4 * np.flatnonzero(self.begins[ids])).tolist(), 4 * len(ids)]
            tokens = ids.tobytes()
            found.update(zip(part, [tokens[a:b] for a, b in zip(edges, edges[1:])]))
        if len(self) + len(found) <= MAX_WORDS:
            self.update(found)
        else:
            self.passing = found

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [BLANK_AFTER_WORD.split(t) if SPACES.search(t) else t.split(" ") for t in texts]
        self.learn(set(filterfalse(self.__contains__, chain.from_iterable(words[1:] for words in split))))
        return [self.ids(words[0]).tobytes() + b"".join(map(self.__getitem__, words[1:])) for words in split]


@lru_cache(maxsize=1)
def word_tokens(tokenizer_path: str) -> WordTokens:
    """One vocabulary with its remembered words per worker process."""
    return WordTokens(tokenizer_path)


def tokenize(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
             end_id: int = 0) -> DataFrame:
    """Tokens of each text, and their place in the partition.

    ``tokenizer_path`` is a byte-level BPE file of the tokenizers library that every executor can open.

    Returns ``id``, ``tokens`` (little-endian 32-bit ids, ``end_id`` last), ``n_tokens``, ``part`` and ``before``.

    ``before`` counts the tokens ahead of the document in its partition ``part``.
    """
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        words = word_tokens(tokenizer_path)
        for whole in batches:
            for batch in slices(whole, 1):
                tokens = [found + end for found in words.encode([t or "" for t in batch.column(1).to_pylist()])]
                counts = np.array([len(t) // 4 for t in tokens], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(tokens, pa.binary()), pa.array(counts),
                     pa.array(np.full(len(tokens), part, np.int32)),
                     pa.array(before + np.cumsum(counts) - counts)],
                    ["id", "tokens", "n_tokens", "part", "before"])
                before += int(counts.sum())

    pair = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = pair.schema["id"].dataType.simpleString()
    return pair.mapInArrow(run, f"id {id_type}, tokens binary, n_tokens long, part int, before long")


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    A piece has the document's ``id``, its ``start`` in the document's tokens,
    its ``ids`` (little-endian 32-bit), the document's ``n_tokens`` with the end
    token, the ``sequence_id`` and its ``offset`` there. Pieces fill their
    sequence without gaps. A null or empty text is its end token alone. Rows
    with equal ids are packed one by one.
    """
    spark = docs.sparkSession
    path = job_output_dir(spark, "tokens")
    # Written once: the places found in this pass must hold in the next one,
    # also if an executor is lost between them.
    tokenize(docs, tokenizer_path, id_col, text_col, end_id).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    # One row for each partition of the pass before.
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    ahead = totals.select("part", (F.sum("total").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("total")).alias("ahead"))
    placed = tokens.join(F.broadcast(ahead), "part").withColumn("at", F.col("ahead") + F.col("before"))
    pieces = F.expr(f"""
        transform(sequence(at div {length}, (at + n_tokens - 1) div {length}), s -> named_struct(
            'start', greatest(s * {length} - at, 0L),
            'ids', substring(tokens,
                int(4 * greatest(s * {length} - at, 0L) + 1),
                int(4 * (least((s + 1) * {length} - at, n_tokens) - greatest(s * {length} - at, 0L)))),
            'sequence_id', s,
            'offset', greatest(at - s * {length}, 0L)))""")
    return placed.select("id", "n_tokens", F.inline(pieces))


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences: ``sequence_id``, its ``tokens`` and the (``id``, ``length``) of each document in it."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids", "id")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id",
        F.expr("aggregate(pieces, X'', (whole, piece) -> whole || piece.ids)").alias("tokens"),
        F.expr("transform(pieces, p -> named_struct('id', p.id, 'length', length(p.ids) div 4))").alias("documents"))
