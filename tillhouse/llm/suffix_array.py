"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), for shards of a few megabytes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import uint64_windows, positions_within_groups

# Number of suffixes whose prefixes are copied per batch.
_SORT_BATCH_SIZE = 1 << 12


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``, ordered by the first ``depth`` bytes, with zero padding past the end.

    Only S-type suffixes (those smaller than their successor) are sorted by comparison. They come last within each
    first-byte bucket. L-type suffixes follow the order of their successors, so they are placed by induced sorting
    in a single ascending scan of the buckets.
    """
    text = np.append(data, np.uint8(0))
    deltas = np.append(np.diff(text.astype(np.int16)), np.int16(1))
    run_ends = np.flatnonzero(deltas)
    run_lengths = np.diff(run_ends, prepend=-1)
    is_s_type = np.repeat(deltas[run_ends] > 0, run_lengths)
    offset_in_run = positions_within_groups(run_lengths)

    bucket_sizes = np.bincount(text, minlength=256)
    bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
    s_suffixes = _sort_directly(text, np.flatnonzero(is_s_type), depth)
    cumulative_l_counts = np.cumsum(np.bincount(text[~is_s_type], minlength=256))
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[np.arange(len(s_suffixes)) + cumulative_l_counts[text[s_suffixes]]] = (
        s_suffixes
    )

    bucket_heads = bucket_starts.copy()
    for byte in np.flatnonzero(bucket_sizes).tolist():
        # L-type suffixes in a run of identical bytes induce each other, so place the whole run in one step.
        l_run_ends = suffix_array[bucket_starts[byte] : bucket_heads[byte]]
        distance = positions_within_groups(offset_in_run[l_run_ends]) + 1
        run_suffixes = np.repeat(l_run_ends, offset_in_run[l_run_ends]) - distance
        suffix_array[bucket_heads[byte] : bucket_heads[byte] + len(run_suffixes)] = (
            run_suffixes[np.argsort(distance, kind="stable")]
        )

        predecessors = (
            suffix_array[bucket_starts[byte] : bucket_starts[byte] + bucket_sizes[byte]]
            - 1
        )
        induced = predecessors[text[predecessors] > byte]
        counts = np.bincount(text[induced], minlength=256)
        suffix_array[
            np.repeat(bucket_heads, counts) + positions_within_groups(counts)
        ] = induced[np.argsort(text[induced], kind="stable")]
        bucket_heads += counts
    return suffix_array[suffix_array < len(data)]


def adjacent_common_prefixes(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent suffixes, capped at ``depth``."""
    prefixes = _prefix_view(data, depth)
    lcp = np.empty(max(len(suffix_array) - 1, 0), np.int64)
    for start in range(0, len(lcp), _SORT_BATCH_SIZE):
        rows = prefixes[suffix_array[start : start + _SORT_BATCH_SIZE + 1]]
        differs = rows[1:] != rows[:-1]
        mismatch = differs.argmax(axis=1)
        lcp[start : start + _SORT_BATCH_SIZE] = np.where(
            differs[np.arange(len(differs)), mismatch], mismatch, depth
        )
    return lcp


def _prefix_view(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by an 8-byte integer prefix key, then as strings in batches that keep equal keys together."""
    keys = uint64_windows(text)[suffixes].byteswap()
    key_order = np.argsort(keys)
    suffixes = suffixes[key_order]
    keys = keys[key_order]
    prefixes = _prefix_view(text, depth)
    for start, end in pairwise(
        [*np.unique(np.searchsorted(keys, keys[::_SORT_BATCH_SIZE])), len(keys)]
    ):
        batch = suffixes[start:end]
        batch[:] = batch[
            np.argsort(prefixes[batch].view(f"S{depth}").ravel(), kind="stable")
        ]
    return suffixes
