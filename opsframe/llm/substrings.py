"""Removal of passages that repeat anywhere in a corpus.

Texts are cut into chunks where a rolling hash of the last bytes says so, which
makes the cuts depend on the content alone: an insertion moves the chunks behind
it but does not change them. Chunks with equal digests are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.llm.text import WHITE_SPACE, byte_values, slices

WINDOW = 16
MIN_CHUNK, MAX_CHUNK = 12, 256
# Four bits that every byte of the window reaches: one cut in 16 bytes, less those too close.
CUT_MASK = np.uint32(0b1111 << (WINDOW - 1))
# A random value for each byte, made by rule.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([i])) for i in range(256)], np.uint32)
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """End offsets of the chunks of one text, given as an array of bytes."""
    if not len(data):
        return np.zeros(0, np.int64)
    rolled = GEAR[data]
    for shift in (1, 2, 4, 8):
        moved = rolled[:-shift] << np.uint32(shift)
        rolled = rolled.copy()
        rolled[shift:] += moved
    cuts = np.flatnonzero((rolled[WINDOW - 1:] & CUT_MASK) == 0) + WINDOW
    # Of cuts close together the first counts, whatever was cut before.
    cuts = cuts[np.diff(cuts, prepend=-MIN_CHUNK) >= MIN_CHUNK]
    ends = np.append(cuts[cuts < len(data)], len(data))
    pieces = -(-np.diff(ends, prepend=0) // MAX_CHUNK)
    if (pieces == 1).all():
        return ends
    starts = np.append(0, ends[:-1])
    inside = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.minimum(np.repeat(starts, pieces) + (inside + 1) * MAX_CHUNK, np.repeat(ends, pieces))


def chunk_digests(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """End offsets and 64-bit digests of a text's chunks."""
    ends = chunk_ends(np.frombuffer(text, np.uint8))
    stops = ends.tolist()
    digest = xxhash.xxh3_64_digest
    joined = b"".join([digest(text[a:b]) for a, b in zip([0, *stops], stops)])
    return ends, np.frombuffer(joined, ">i8").astype(np.int64)


def repeated_spans(text: bytes, elsewhere: np.ndarray,
                   min_words: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Byte spans of whole words to remove from a text, and the digests of their chunks.

    ``elsewhere`` holds the digests of chunks that another text keeps. A chunk
    seen earlier in the text counts as well. Only runs of such chunks with
    ``min_words`` words or more are removed.
    """
    ends, digests = chunk_digests(text)
    _, first, back = np.unique(digests, return_index=True, return_inverse=True)
    copied = first[back] < np.arange(len(digests))
    if len(elsewhere):
        copied |= np.isin(digests, elsewhere)
    runs = np.flatnonzero(np.diff(np.concatenate([[0], copied.astype(np.int8), [0]]))).reshape(-1, 2)
    starts = np.append(0, ends)
    spans, gone = [], [digests[:0]]
    for low, high in runs:
        a, b = int(starts[low]), int(starts[high])
        # Words cut by the edge of the run stay whole.
        space = IS_SPACE[np.frombuffer(text, np.uint8, b - a, a)]
        gaps = np.flatnonzero(space)
        if a and text[a - 1] not in WHITE_SPACE:
            a += int(gaps[0]) if len(gaps) else b - a
        if b < len(text) and text[b] not in WHITE_SPACE:
            b = int(starts[low] + gaps[-1]) + 1 if len(gaps) else a
        if b > a and len(text[a:b].split()) >= min_words:
            spans.append((a, b))
            gone.append(digests[low:high])
    return spans, np.concatenate(gone)


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])


def repeated_chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``copies``: the (digest, kept_in) pairs of chunks that a smaller id keeps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                found = [np.unique(chunk_digests(t)[1]) for t in byte_values(batch.column(1))]
                counts = np.array([len(d) for d in found], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), counts))),
                     pa.array(np.concatenate(found))], ["id", "digest"])

    pair = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    chunks = pair.mapInArrow(run, f"id {pair.schema['id'].dataType.simpleString()}, digest long")
    kept = chunks.groupBy("digest").agg(F.min("id").alias("kept_in"), F.max("id").alias("last")).where(
        "kept_in < last").select("digest", "kept_in")
    return (chunks.join(kept, "digest").where("id > kept_in").groupBy("id")
            .agg(F.collect_list(F.struct("digest", "kept_in")).alias("copies")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 25) -> DataFrame:
    """``docs`` with passages that occur before cut out of ``text_col``.

    The copy in the document of smallest id stays, and in it the first one. Two
    columns are added: ``removed_spans``, the byte offsets (``start``, ``end``)
    in the old text, and ``kept_in``, the ids of the documents that keep what was
    removed. They replace columns of these names. A passage is found if a run of
    whole chunks inside it has ``min_words`` words, so passages of about twice
    that length are found nearly always.

    A null text stays null. Rows with equal ids count as one document, so a
    passage that two of them share stays in both, and a document without an id
    only loses what repeats within itself.
    """
    copies = repeated_chunks(docs, id_col, text_col)
    columns = [c for c in docs.columns if c not in ("removed_spans", "kept_in")]
    # Other columns travel in one struct, so that their names don't matter.
    rows = docs.select(F.struct(*[c for c in columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    joined = rows.join(copies, F.col("row")[id_col] == copies["id"], "left").select("row", "text", "copies")
    schema = T.StructType([*rows.schema.fields,
                           T.StructField("removed_spans", T.ArrayType(T.StructType([
                               T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
                           T.StructField("kept_in", T.ArrayType(docs.schema[id_col].dataType))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                texts = batch.column(1).cast(pa.binary()).to_pylist()
                spans, kept_in = [], []
                for i, (text, copies) in enumerate(zip(texts, batch.column(2))):
                    digests = copies.values.field(0).to_numpy() if copies.is_valid else np.zeros(0, np.int64)
                    cut, gone = repeated_spans(text or b"", digests, min_words)
                    spans.append([{"start": a, "end": b} for a, b in cut])
                    owners = copies.values.field(1).filter(pa.array(np.isin(digests, gone))) if (
                        cut and copies.is_valid) else []
                    kept_in.append(sorted({owner.as_py() for owner in owners}))
                    if cut:
                        texts[i] = _without(text, cut)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(spans, SPANS),
                     pa.array(kept_in, pa.list_(batch.column(2).type.value_type.field("kept_in").type))], schema.names)

    return joined.mapInArrow(run, schema).select(
        *[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns],
        "removed_spans", "kept_in")
