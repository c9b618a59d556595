"""Arrow batches of text inside Spark tasks, cut to a bounded working size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Characters handled at once by the vectorised text operators; their arrays
#: take some tens of bytes per character.
SLICE_CHARS = 1_500_000


def slices(lengths, budget: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges ``[start, stop)`` of neighbouring rows whose lengths add up to at
    most ``budget``; a longer row is a range of its own."""
    start, total = 0, 0
    for i, n in enumerate(lengths):
        if i > start and total + n > budget:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins, with
    the total length at the end.  A null text has no bytes."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def binary_rows(rows: np.ndarray) -> pa.Array:
    """A binary array whose values are the rows of a matrix of bytes."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def matrix(values: pa.Array, width: int) -> np.ndarray:
    """The inverse of ``binary_rows``."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    at = np.frombuffer(values.buffers()[1], dtype=np.int32)[values.offset]
    return np.frombuffer(values.buffers()[2], dtype=np.uint8)[at : at + len(values) * width].reshape(-1, width)
