"""Vectorized tokenization of a batch of texts into 64-bit word hashes."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    uint64_windows,
    positions_within_groups,
    mix64,
    text_bytes,
)

# Number of hash buckets for word counts. Bounds the size of the table sent to every task.
WORD_HASH_BUCKETS = 1 << 18
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(
    texts: pa.Array, separators: str = string.whitespace
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on the ASCII ``separators``, and return the word hashes and each text's offset into them."""
    data, offsets = text_bytes(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), "", separators[0]
        )
    )
    in_word = np.frombuffer(
        data.tobytes().translate(
            bytes(chr(byte) not in separators for byte in range(256))
        ),
        bool,
    )
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    byte_windows = uint64_windows(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash each chunk of up to eight bytes together with the number of bytes remaining in its word."""
        remaining = remaining.view(np.uint64)
        return mix64(
            (byte_windows[positions] << (8 - np.minimum(remaining, 8)) * 8)
            + remaining * _GOLDEN_RATIO
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_indices] - 1) >> 3
    positions = np.repeat(starts[long_indices], extra_chunks) + 8 * (
        positions_within_groups(extra_chunks) + 1
    )
    hashes[long_indices] += np.add.reduceat(
        hash_chunks(positions, np.repeat(ends[long_indices], extra_chunks) - positions),
        np.cumsum(extra_chunks) - extra_chunks,
    )
    return hashes, np.searchsorted(starts, offsets)


def word_bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & WORD_HASH_BUCKETS - 1
