"""Text columns as flat byte arrays, so that tasks work on whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes looked at in one step; a longer text is worked through piece by piece.
STEP_BYTES = 4_000_000


def utf8(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A text column as UTF-8 bytes, NULL as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_binary()).fill_null(b"")


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, bounds)``: text ``i`` is ``bytes[bounds[i]:bounds[i + 1]]``."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[bounds[0]: bounds[-1]], bounds - bounds[0]


def steps(total: int, overlap: int = 0) -> Iterator[tuple[int, int, int]]:
    """``(start, stop, read_to)`` over ``total`` bytes; ``overlap`` more bytes may be read."""
    for start in range(0, total, STEP_BYTES):
        stop = min(total, start + STEP_BYTES)
        yield start, stop, min(total, stop + overlap)


def add_per_text(out: np.ndarray, bounds: np.ndarray, start: int, values: np.ndarray) -> None:
    """Add ``values``, one for each byte from ``start`` on, to the texts they belong to."""
    if not len(values):
        return
    first = int(np.searchsorted(bounds, start, "right")) - 1
    last = int(np.searchsorted(bounds, start + len(values), "left"))
    edges = np.clip(bounds[first: last + 1] - start, 0, len(values))
    sums = np.concatenate([np.zeros(1), np.cumsum(values, dtype=np.float64)])
    out[first:last] += sums[edges[1:]] - sums[edges[:-1]]
