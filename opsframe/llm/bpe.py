"""Byte-level BPE as recursive SQL: encoding by merge ranks, and decoding.

Each worker holds the merges as a DuckDB table. The distinct words of a batch
become rows of one token each, and a recursive query contracts the leftmost pair
of lowest rank in every word until none is left.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.text import BLANK_AFTER_WORD, SPACES, slices

# The words inside which pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = regex.compile(SPLIT)
# Words whose tokens a worker remembers, and bytes of words in one query.
MAX_WORDS = 3 << 17
QUERY_BYTES = 1 << 18

# ``bytes`` has a row for each token: its place (word number times 2^32, plus the
# position in the word) and its id. ``pair`` is the best pair's merged id, which is
# its rank, times 2^32 plus its position, and ``gone`` is the place of the pair's right half.
# A word is finished, and leaves the recursion, when it has no pair to merge.
ENCODE = """
WITH RECURSIVE step(place, token, live) AS (
    SELECT place, token, true FROM bytes
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT place, place >> 32 AS word, token,
               lead(token) OVER ordered AS next_token, lead(place) OVER ordered AS next_place
        FROM step WHERE live WINDOW ordered AS (ORDER BY place)
    ), best AS (
        SELECT word, min(merged::BIGINT << 32 | (place & 4294967295)) AS pair,
               arg_min(next_place, merged::BIGINT << 32 | (place & 4294967295)) AS gone
        FROM pairs JOIN merges ON token = first AND next_token = second
        WHERE next_place >> 32 = word GROUP BY word
    )
    SELECT place, CASE WHEN place & 4294967295 = pair & 4294967295 THEN pair >> 32 ELSE token END, pair IS NOT NULL
    FROM pairs LEFT JOIN best USING (word) WHERE gone IS NULL OR place <> gone)
)
SELECT place >> 32 AS word, token FROM step WHERE NOT live ORDER BY place
"""

# Bytes are written as the characters of the same numbers.
DECODE = """
SELECT row, string_agg(piece, '' ORDER BY position) AS text
FROM ids JOIN vocabulary USING (token) GROUP BY row
"""


class Vocabulary:
    """Ranks of a ``.tiktoken`` file as DuckDB tables, with the tokens of words met before."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in file if line.strip())}
        self.size = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        merges = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        first, second, merged = (pa.array(column, pa.int32()) for column in zip(*merges))
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        self._create("merges", {"first": first, "second": second, "merged": merged})
        self._create("vocabulary", {"token": pa.array(ranks.values(), pa.int32()),
                                    "piece": [token.decode("latin-1") for token in ranks]})
        self.tokens: dict[str, bytes] = {}

    def _create(self, name: str, columns: dict) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.database.unregister("given")

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self.database.register(name, pa.table(columns))
        found = self.database.sql(sql).to_arrow_table()
        self.database.unregister(name)
        return found

    def _merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word, none of which is empty."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        word = np.repeat(np.arange(len(words)), lengths)
        place = word << 32 | (np.arange(lengths.sum()) - starts[word])
        found = self._query(ENCODE, "bytes", {
            "place": place, "token": self.of_byte[np.frombuffer(b"".join(words), np.uint8)]})
        ends = np.cumsum(np.bincount(found["word"].to_numpy(), minlength=len(words)))
        return np.split(found["token"].to_numpy().astype("<u4"), ends[:-1])

    def _learn(self, words: set[str]) -> None:
        """Remember the tokens of all ``words``, and of earlier ones as far as there is room."""
        new = sorted(words - self.tokens.keys())
        if len(self.tokens) + len(new) > MAX_WORDS:
            self.tokens = {word: self.tokens[word] for word in words & self.tokens.keys()}
        raw = [word.encode() for word in new]
        start = size = 0
        for i, word in enumerate(raw):
            size += len(word)
            if size >= QUERY_BYTES or i == len(raw) - 1:
                self.tokens |= zip(new[start:i + 1], (ids.tobytes() for ids in self._merge(raw[start:i + 1])))
                start, size = i + 1, 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian 32-bit integers."""
        # A word never ends in the blank before the next one, so texts are cut there.
        cut = []
        for text in texts:
            first, *rest = BLANK_AFTER_WORD.split(text) if SPACES.search(text) else text.split(" ")
            cut.append([first, *[" " + piece for piece in rest]])
        words = {piece: WORD.findall(piece) for piece in {piece for pieces in cut for piece in pieces}}
        self._learn({word for own in words.values() for word in own})
        ids = {piece: b"".join([self.tokens[word] for word in own]) for piece, own in words.items()}
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in cut]

    def decode(self, rows: list[bytes]) -> list[bytes]:
        """Bytes of each row of ids."""
        lengths = np.fromiter((len(ids) // 4 for ids in rows), np.int64, len(rows))
        tokens = np.frombuffer(b"".join(rows), "<u4").astype(np.int64)
        if len(tokens) and tokens.max() >= self.size:
            raise ValueError(f"token id {tokens.max()} is not in the vocabulary")
        found = self._query(DECODE, "ids", {
            "row": np.repeat(np.arange(len(rows)), lengths), "position": np.arange(len(tokens)), "token": tokens})
        texts = dict(zip(found["row"].to_pylist(), found["text"].to_pylist()))
        return [texts.get(i, "").encode("latin-1") for i in range(len(rows))]


@lru_cache(maxsize=1)
def vocabulary(ranks_path: str) -> Vocabulary:
    """One vocabulary per worker process."""
    return Vocabulary(ranks_path)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``ids``, each text's tokens as little-endian 32-bit integers; none for a null text.

    ``ranks_path`` is a rank file that every executor can open. A single word is
    merged pair by pair, so its time grows with the square of its length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1, 4 << 20):
                ids = vocabulary(ranks_path).encode([text or "" for text in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    pair = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return pair.mapInArrow(run, f"id {pair.schema['id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encode`` with ``decoded``, the bytes that their ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1, 2 << 20):
                texts = vocabulary(ranks_path).decode([ids or b"" for ids in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                                 ["id", "ids", "decoded"])

    encoded = encoded.select("id", "ids")
    return encoded.mapInArrow(run, f"id {encoded.schema['id'].dataType.simpleString()}, ids binary, decoded binary")
