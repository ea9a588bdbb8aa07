"""T-occurrence search over a shard's inverted index using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

# Coefficient from the paper that controls how many posting lists are treated as long.
LONG_LIST_COEFFICIENT = 0.0085
SIGNATURE_BITS_PER_SHINGLE = 4


class InvertedIndex:
    """Maps each shingle that occurs in at least two sets to a sorted posting list of set ids."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.size = len(sets)
        set_ids = np.repeat(np.arange(self.size), [len(shingles) for shingles in sets])
        _, list_ids, lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._lengths = np.where(lengths > 1, lengths, 0)
        self._ends = np.cumsum(self._lengths)
        is_shared = self._lengths[list_ids] > 0
        list_ids = list_ids[is_shared]
        set_ids = set_ids[is_shared]
        self.shared_counts = np.bincount(set_ids, minlength=self.size)
        self._lists_of = np.split(list_ids, np.cumsum(self.shared_counts)[:-1])
        self._postings = np.sort(list_ids * self.size + set_ids)
        self._members = memoryview(self._postings % self.size)

    def search(
        self, query: int, min_overlap: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[int]:
        """Yield each candidate set that shares at least ``min_overlap[candidate]`` shingles with the query.

        The longest posting lists are excluded from the merge, lowering its threshold by one each, and are probed by
        binary search for the sets that meet it. The caller may clear entries of ``is_candidate`` between results.
        """
        list_ids = self._lists_of[query]
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        threshold = int(min_overlap[is_candidate].min())
        long_count = min(
            threshold - 1,
            int(
                threshold
                / (LONG_LIST_COEFFICIENT * math.log2(self._lengths[list_ids[0]]) + 1)
            ),
        )
        long_list_keys = np.sort(list_ids[:long_count]) * self.size
        short_list_ids = list_ids[long_count:]

        def find_next_candidate(start: int) -> int:
            remaining = is_candidate[start:]
            return start + int(remaining.argmax()) if remaining.any() else self.size

        for candidate, count in self._merge_skip(
            short_list_ids, threshold - long_count, find_next_candidate
        ):
            if count + long_count >= min_overlap[candidate]:
                probes = long_list_keys + candidate
                found = (
                    self._postings.take(
                        self._postings.searchsorted(probes), mode="clip"
                    )
                    == probes
                )
                if count + np.count_nonzero(found) >= min_overlap[candidate]:
                    yield candidate

    def _merge_skip(
        self,
        list_ids: np.ndarray,
        threshold: int,
        find_next_candidate: Callable[[int], int],
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, count) for each candidate that occurs in at least ``threshold`` of the posting lists."""
        set_ids = self._members
        ends = self._ends[list_ids]
        heap = [
            (set_ids[pos], pos, end)
            for pos, end in zip(
                (ends - self._lengths[list_ids]).tolist(), ends.tolist()
            )
        ]
        heapify(heap)
        while len(heap) >= threshold:
            top, popped = heap[0][0], []
            while heap and heap[0][0] == top:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                if find_next_candidate(top) == top:
                    yield top, len(popped)
                target = find_next_candidate(top + 1)
            else:
                # A set id below the head of the threshold-th list cannot occur in enough lists.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target = find_next_candidate(heap[0][0])
            if target == self.size:
                return
            for _, pos, end in popped:
                if (pos := bisect_left(set_ids, target, pos, end)) < end:
                    heappush(heap, (set_ids[pos], pos, end))


def join_components(
    sets: Sequence[np.ndarray], labels: np.ndarray, min_similarity: Fraction
) -> np.ndarray:
    """Merge the components of sets whose Jaccard similarity is at least ``min_similarity``, keeping the smaller label.

    Each set is only compared with earlier sets in other components, so a cluster of near-duplicates costs about one
    search step per member rather than per pair. Candidates are first pruned by size and bitmap signature.
    """
    index, labels = InvertedIndex(sets), labels.copy()
    sizes = np.array([len(shingles) for shingles in sets])
    signatures = _bitmap_signatures(sets, sizes)
    numerator, denominator = min_similarity.as_integer_ratio()
    for query in np.flatnonzero(index.shared_counts * denominator >= sizes * numerator):
        min_overlap = -(
            -numerator * (sizes[:query] + sizes[query]) // (numerator + denominator)
        )
        can_match = (
            np.minimum(index.shared_counts[:query], index.shared_counts[query])
            >= min_overlap
        )
        is_candidate = can_match & (labels[:query] != labels[query])
        candidates = np.flatnonzero(is_candidate)
        hamming_distances = np.bitwise_count(
            signatures[candidates] ^ signatures[query]
        ).sum(axis=1, dtype=np.int64)
        is_candidate[candidates] = (
            sizes[candidates] + sizes[query] - hamming_distances
            >= 2 * min_overlap[candidates]
        )
        if not is_candidate.any():
            continue
        for match in index.search(query, min_overlap, is_candidate):
            min_label, max_label = sorted((labels[match], labels[query]))
            labels[labels == max_label] = min_label
            is_candidate &= labels[:query] != min_label
    return labels


def _bitmap_signatures(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap of each set's shingles. Hamming distance is a lower bound on symmetric difference size."""
    width = 64 * (SIGNATURE_BITS_PER_SHINGLE * int(sizes.mean()) // 64 + 1)
    bits = np.repeat(np.arange(len(sets)) * width, sizes) + (
        np.concatenate(sets) % np.uint64(width)
    ).view(np.int64)
    return (
        np.packbits(np.bincount(bits, minlength=len(sets) * width) & 1)
        .view(np.uint64)
        .reshape(len(sets), -1)
    )
