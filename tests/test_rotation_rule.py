"""The segment cut rule, checked without Spark on generated line sizes."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from opsframe.operators.rotation import cut_segments


def writer_model(lines, max_bytes):
    """A rotating writer: new file before a record when the file is non-empty and full."""
    files, current = [], []
    size = 0
    for chars, nbytes in lines:
        if current and size + chars >= max_bytes:
            files.append(current)
            current, size = [], 0
        current.append((chars, nbytes))
        size += nbytes
    if current:
        files.append(current)
    return [i for i, f in enumerate(files) for _ in f]


sizes = st.integers(1, 120).flatmap(lambda c: st.tuples(st.just(c), st.integers(c, 3 * c)))


@given(lines=st.lists(sizes, max_size=60), max_bytes=st.integers(1, 300))
def test_cut_rule_equals_a_rotating_writer(lines, max_bytes):
    chars = np.array([c for c, _ in lines], dtype=np.int64)
    nbytes = np.array([b for _, b in lines], dtype=np.int64)
    want = writer_model(lines, max_bytes)
    assert cut_segments(chars, nbytes, max_bytes)[0].tolist() == want
    # Cutting the lines into two batches and carrying the state changes nothing.
    k = len(lines) // 2
    first, state = cut_segments(chars[:k], nbytes[:k], max_bytes)
    second, _ = cut_segments(chars[k:], nbytes[k:], max_bytes, state=state)
    assert first.tolist() + second.tolist() == want
