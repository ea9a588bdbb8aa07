"""NumPy helpers for vectorised processing of text batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack lists with lengths ``counts`` into one binary value each, avoiding per-element overhead in Spark."""
    offsets = pa.array(np.append(0, np.cumsum(counts)) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(counts),
        [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())],
    )


def unpack_lists(packed_lists: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_lists`` into flat values of dtype ``kind`` and list lengths."""
    data, offsets = text_bytes(packed_lists)
    return data.view(kind), np.diff(offsets) // np.dtype(kind).itemsize


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _HASH_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _HASH_MULTIPLIERS[1]
    return values ^ values >> 31


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each value in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)
