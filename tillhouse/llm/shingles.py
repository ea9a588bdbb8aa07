"""Word shingle sets represented as 64-bit hashes, sorted by ascending estimated frequency."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import run_starts, mix64
from tillhouse.llm.execution import sum_counts
from tillhouse.llm.words import WORD_HASH_BUCKETS, word_bucket_indices, word_hashes


def estimate_word_frequencies(texts: DataFrame) -> np.ndarray:
    """Return log-scaled word frequencies over the ``text`` column, as one byte per hash bucket."""

    def count_words(batch: pa.Array) -> np.ndarray:
        return np.bincount(
            word_bucket_indices(word_hashes(batch)[0]), minlength=WORD_HASH_BUCKETS
        )

    return (
        4 * np.log2(np.maximum(sum_counts(texts, count_words, WORD_HASH_BUCKETS), 1))
    ).astype(np.uint8)


def shingle_sets(
    texts: pa.Array, shingle_size: int, bucket_freqs: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct hashed shingles of ``shingle_size`` words for each text.

    A shorter text yields one shingle, or none if it has no words. The top byte of each hash is the log-scaled
    frequency of the shingle's rarest word, an upper bound on its own frequency. This gives all sets the same
    global ordering, with boilerplate last.
    """
    words, offsets = word_hashes(texts)
    word_freqs = bucket_freqs[word_bucket_indices(words)]
    shingles = _hash_shingles(words, word_freqs, shingle_size)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= shingle_size:
            doc_shingles = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(doc_shingles[run_starts(doc_shingles)])
        else:
            sets.append(
                _hash_shingles(
                    words[start:end], word_freqs[start:end], max(end - start, 1)
                )
            )
    return sets


def _hash_shingles(
    words: np.ndarray, word_freqs: np.ndarray, shingle_size: int
) -> np.ndarray:
    n_shingles = max(len(words) - shingle_size + 1, 0)
    hashes = words[:n_shingles]
    min_freqs = word_freqs[:n_shingles]
    for offset in range(1, shingle_size):
        hashes = mix64(hashes) + words[offset : offset + n_shingles]
        min_freqs = np.minimum(min_freqs, word_freqs[offset : offset + n_shingles])
    return min_freqs.astype(np.uint64) << 56 | hashes >> 8
