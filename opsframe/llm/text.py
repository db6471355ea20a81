"""Text columns inside Arrow batches, and the plain word rule of this package."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute

# Words are runs of anything but these bytes, which is also how
# ``bytes.split()`` cuts; case folding is for A-Z only, as ``bytes.lower()`` does.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Byte-level tokenizers never join a blank to the word before it, so a text can
# be cut at such blanks. Where only single blanks occur, every blank is one.
SPACES = re.compile(r"\s ")
BLANK_AFTER_WORD = re.compile(r"(?<=\S) ")


def byte_values(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: int, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that one slice holds about ``max_bytes`` of a text column.

    A single longer text is a slice of its own.
    """
    start = size = 0
    lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
    for row, length in enumerate(lengths):
        if size and size + length > max_bytes:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if start < batch.num_rows:
        yield batch.slice(start)
