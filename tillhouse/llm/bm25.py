"""BM25 retrieval: corpus statistics and inverted indexes over a shard or a block of seed documents.

Text is tokenised on ASCII whitespace and punctuation, and only A-Z is lowercased. A document's *topic* is a MinHash
bucket derived from its lowest term hash, which two documents share with probability equal to their Jaccard similarity.
"""

from __future__ import annotations

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    pack_lists,
    positions_within_groups,
    run_starts,
    unpack_lists,
)
from tillhouse.llm.execution import sum_counts
from tillhouse.llm.words import WORD_HASH_BUCKETS, word_bucket_indices, word_hashes

# Standard BM25 parameters: term frequency saturation (K1) and document length normalisation (B).
K1 = 1.2
B = 0.75
# The number of topics, which bounds the topic size table sent to every task.
NUM_TOPICS = 1 << 16
# Per-row overhead added to a topic's size, so that empty texts also count.
ROW_BYTES = 64
# Terms in more than this fraction of a shard's documents are stored densely, with one weight per document.
DENSE_SHARE = 1 / 16
# Maximum number of terms a seed block scores by matrix multiplication. All others use posting lists.
MOST_DENSE_TERMS = 1024
# Seeds and documents with less than this fraction of the mean dense term count are excluded from the multiplication.
_MIN_COMMON_SHARE = 1 / 4
# Approximate cost of scanning one posting, measured in scalar multiplications of the matrix product.
_PRODUCTS_PER_ENTRY = 80
# Posting lists are read in strips of this many seeds, since copying a strip costs little more than fetching one seed.
_STRIP_WIDTH = 16
# Strips per batch, chosen so that the strips and their weights fit in a core's cache.
_STRIPS_AT_ONCE = 1 << 11
_DOCUMENT_BITS = 24
_SEPARATORS = string.whitespace + string.punctuation


class CorpusStatistics(NamedTuple):
    rarity: np.ndarray
    """Inverse document frequency (IDF) per term hash bucket."""
    mean_length: float
    topic_bytes: np.ndarray


class _Postings(NamedTuple):
    """One posting per distinct (term, document) pair, sorted by term, plus the document ``lengths``."""

    terms: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray


def corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute statistics over the entire ``text`` column, so that scores are comparable across shards."""

    def count_batch(batch: pa.Array) -> np.ndarray:
        words = word_hashes(batch, _SEPARATORS)
        terms, _, _, lengths = _postings(*words)
        sizes = np.bincount(
            _topics_from_hashes(*words),
            pc.binary_length(batch).to_numpy() + ROW_BYTES,
            NUM_TOPICS,
        ).astype(np.int64)
        return np.concatenate(
            [
                np.bincount(word_bucket_indices(terms), minlength=WORD_HASH_BUCKETS),
                sizes,
                [len(batch), lengths.sum()],
            ]
        )

    counts = sum_counts(texts, count_batch, WORD_HASH_BUCKETS + NUM_TOPICS + 2)
    doc_freqs, topic_bytes, (num_docs, total_length) = np.split(
        counts, [WORD_HASH_BUCKETS, WORD_HASH_BUCKETS + NUM_TOPICS]
    )
    idf = np.log1p((np.maximum(num_docs - doc_freqs, 0) + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(
        idf.astype(np.float32), max(total_length, 1) / max(num_docs, 1), topic_bytes
    )


def assign_topics(texts: pa.Array) -> np.ndarray:
    return _topics_from_hashes(*word_hashes(texts, _SEPARATORS))


class Bm25Index:
    """Inverted index that scores a shard's documents, using all terms of one of them (the seed) as the query."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics) -> None:
        terms, self._documents, frequencies, lengths = _postings(
            *word_hashes(texts, _SEPARATORS)
        )
        saturated_tf = _saturate_frequencies(
            frequencies, self._documents, lengths, statistics.mean_length
        )
        self._weights = statistics.rarity[word_bucket_indices(terms)] * saturated_tf
        self._list_starts = run_starts(terms)
        self._list_lengths = np.diff(self._list_starts, append=len(terms))
        list_ids = np.repeat(np.arange(len(self._list_starts)), self._list_lengths)
        doc_ends = np.cumsum(np.bincount(self._documents, minlength=len(texts)))
        self._lists_of = np.split(
            np.sort(self._documents << 32 | list_ids) & 0xFFFFFFFF, doc_ends[:-1]
        )

        self._is_dense = self._list_lengths > DENSE_SHARE * len(texts)
        self._dense_rows, dense_mask = (
            np.cumsum(self._is_dense) - 1,
            self._is_dense[list_ids],
        )
        self._dense = np.zeros(
            (np.count_nonzero(self._is_dense), len(texts)), np.float32
        )
        self._dense[
            self._dense_rows[list_ids[dense_mask]], self._documents[dense_mask]
        ] = self._weights[dense_mask]

    def scores(self, seed: int) -> np.ndarray:
        list_ids = self._lists_of[seed]
        dense_ids = list_ids[self._is_dense[list_ids]]
        sparse_ids = list_ids[~self._is_dense[list_ids]]
        postings = np.repeat(
            self._list_starts[sparse_ids], self._list_lengths[sparse_ids]
        ) + positions_within_groups(self._list_lengths[sparse_ids])
        scores = np.bincount(
            self._documents[postings], self._weights[postings], len(self._lists_of)
        )
        return scores + self._dense[self._dense_rows[dense_ids]].sum(axis=0)

    def neighbours(self, seed: int, is_unused: np.ndarray) -> np.ndarray:
        """Return the unused documents by descending score, breaking ties by document order."""
        unused = np.flatnonzero(is_unused)
        return unused[np.argsort(-self.scores(seed)[unused], kind="stable")]


def term_lists(texts: pa.Array) -> dict[str, pa.Array]:
    """Return each text's distinct ``terms`` and their ``frequencies`` as packed lists."""
    terms, documents, frequencies, _ = _postings(*word_hashes(texts, _SEPARATORS))
    order = np.argsort(documents, kind="stable")
    counts = np.bincount(documents, minlength=len(texts))
    return {
        "terms": pack_lists(terms[order], counts),
        "frequencies": pack_lists(frequencies[order].astype(np.int32), counts),
    }


def seed_entries(seed_terms: pa.Array, seeds: np.ndarray, num_buckets: int) -> pa.Array:
    """Pack (term, seed) pairs into ``num_buckets`` binary values. A term maps to the same bucket in every task."""
    terms, counts = unpack_lists(seed_terms, np.int64)
    entries = terms << _DOCUMENT_BITS | np.repeat(seeds, counts)
    buckets = terms % num_buckets
    return pack_lists(
        entries[np.argsort(buckets)], np.bincount(buckets, minlength=num_buckets)
    )


def seed_lists(entries: pa.Array, size: int) -> dict[str, list[bytes]]:
    """Build one bucket's index row for a block of ``size`` seeds: its ``vocabulary`` and the ``seeds`` per term."""
    entries = np.sort(unpack_lists(entries, np.int64)[0])
    starts = run_starts(entries >> _DOCUMENT_BITS)
    dtype = np.min_scalar_type(size)
    return {
        "vocabulary": [(entries[starts] >> _DOCUMENT_BITS).tobytes()],
        "lengths": [np.diff(starts, append=len(entries)).astype(dtype).tobytes()],
        "seeds": [(entries & (1 << _DOCUMENT_BITS) - 1).astype(dtype).tobytes()],
    }


class SeedBlock:
    """Scores documents from any shard against many seeds at once, using all terms of each seed as its query.

    Every term has a posting list of seeds. The most common terms are also stored in a dense matrix over the seeds
    that contain many of them, with a second posting list for the remaining seeds. The longer the documents, the more
    matrix rows are cheaper to multiply than to scan as posting lists. Both paths produce the same score.
    """

    def __init__(
        self, posting_lists: pa.Table, size: int, statistics: CorpusStatistics
    ) -> None:
        def unpack_column(
            name: str, dtype: type = np.min_scalar_type(size).type
        ) -> np.ndarray:
            return unpack_lists(posting_lists[name].combine_chunks(), dtype)[0]

        self.size = size
        self._mean_length = statistics.mean_length
        vocabulary = unpack_column("vocabulary", np.int64)
        seeds = unpack_column("seeds")
        lengths = unpack_column("lengths").astype(np.int32)
        self._vocabulary = pd.Index(vocabulary)
        self._rarity = statistics.rarity[word_bucket_indices(vocabulary)]

        dense_ids = np.argsort(-np.exp(-self._rarity) * lengths)[:MOST_DENSE_TERMS]
        self.dense_terms = len(dense_ids)
        self._dense_rows = np.full(len(vocabulary), -1, np.int16)
        self._dense_rows[dense_ids], incidence = np.arange(len(dense_ids)), np.zeros(
            (len(dense_ids), size), bool
        )
        for row, end, length in zip(
            incidence, np.cumsum(lengths)[dense_ids], lengths[dense_ids]
        ):
            row[seeds[end - length : end]] = True

        # Renumber seeds within the block so that those in the dense matrix come first.
        is_dense_seed = _has_many_common_terms(incidence.sum(axis=0))
        self._dense = incidence.compress(is_dense_seed, axis=1).astype(float)
        sparse_incidence = incidence.compress(~is_dense_seed, axis=1)
        self._columns = np.argsort(np.argsort(~is_dense_seed, kind="stable"))
        sparse_seeds = (self._dense.shape[1] + sparse_incidence.nonzero()[1]).astype(
            seeds.dtype
        )
        seeds = np.append(self._columns.astype(seeds.dtype)[seeds], sparse_seeds)
        self._strips, self._strip_counts = _pad_to_strips(
            seeds, np.append(lengths, sparse_incidence.sum(1, np.int32)), size
        )
        self._first_strips = np.cumsum(self._strip_counts) - self._strip_counts

    def scores(self, terms: pa.Array, frequencies: pa.Array) -> np.ndarray:
        """Return a document-by-seed score matrix, rounded to single precision so that identical texts tie."""
        (terms, counts), (frequencies, _) = unpack_lists(terms, np.int64), unpack_lists(
            frequencies, np.int32
        )
        documents = np.repeat(np.arange(len(counts)), counts)
        list_ids = self._vocabulary.get_indexer(terms)
        lengths = np.bincount(documents, frequencies, len(counts))
        matched = np.flatnonzero(list_ids >= 0)
        documents = documents[matched]
        list_ids = list_ids[matched]
        weights = self._rarity[list_ids] * _saturate_frequencies(
            frequencies[matched], documents, lengths, self._mean_length
        )

        matrix_rows = self._dense_rows[list_ids]
        dense_idx = np.flatnonzero(matrix_rows >= 0)
        is_dense_doc = _has_many_common_terms(
            np.bincount(documents[dense_idx], minlength=len(counts))
        )
        dense_idx = dense_idx[is_dense_doc[documents[dense_idx]]]
        num_dense_docs = np.count_nonzero(is_dense_doc)
        num_rows = self._rows_worth_multiplying(
            matrix_rows[dense_idx], list_ids[dense_idx], num_dense_docs
        )
        dense_idx = dense_idx[matrix_rows[dense_idx] < num_rows]
        dense_weights = np.zeros((num_dense_docs, num_rows))
        dense_weights[
            np.cumsum(is_dense_doc)[documents[dense_idx]] - 1, matrix_rows[dense_idx]
        ] = weights[dense_idx]
        list_ids[dense_idx] = len(self._vocabulary) + matrix_rows[dense_idx].astype(
            list_ids.dtype
        )

        scores = np.zeros((len(counts), self.size))
        scores[is_dense_doc, : self._dense.shape[1]] = (
            dense_weights @ self._dense[:num_rows]
        )
        self._add_lists(
            scores, documents, list_ids, self._strip_counts[list_ids], weights
        )
        return scores.astype(np.float32).take(self._columns, axis=1)

    def _rows_worth_multiplying(
        self, matrix_rows: np.ndarray, list_ids: np.ndarray, documents: int
    ) -> int:
        """Return how many leading matrix rows to multiply to score ``documents`` documents at the lowest cost."""
        posting_counts = _STRIP_WIDTH * np.bincount(
            matrix_rows, self._strip_counts[list_ids], self.dense_terms
        )
        savings = (
            posting_counts * _PRODUCTS_PER_ENTRY - documents * self._dense.shape[1]
        )
        return int(np.append(0, np.cumsum(savings)).argmax())

    def _add_lists(
        self,
        scores: np.ndarray,
        documents: np.ndarray,
        list_ids: np.ndarray,
        strip_counts: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each weight in place to its document's score for every seed in the corresponding posting list."""
        offsets = np.cumsum(strip_counts) - strip_counts
        shifts = self._first_strips[list_ids] - offsets
        posting_counts = strip_counts * _STRIP_WIDTH
        for start, end in pairwise(
            [
                *run_starts(documents, offsets // _STRIPS_AT_ONCE).tolist(),
                len(strip_counts),
            ]
        ):
            strip_ids = shifts[start:end].repeat(strip_counts[start:end])
            strip_ids += np.arange(offsets[start], offsets[start] + len(strip_ids))
            seeds = self._strips.take(strip_ids, axis=0).ravel()
            increments = weights[start:end].repeat(posting_counts[start:end])
            scores[documents[start]] += np.bincount(seeds, increments, self.size)[
                : self.size
            ]


def _has_many_common_terms(term_counts: np.ndarray) -> np.ndarray:
    return term_counts * len(term_counts) > _MIN_COMMON_SHARE * term_counts.sum()


def _pad_to_strips(
    seeds: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return posting lists as rows of ``_STRIP_WIDTH`` seeds, padded with ids >= ``size``, and row counts per list."""
    counts = -(-lengths // _STRIP_WIDTH)
    padding = np.arange(
        size, size + _STRIP_WIDTH, dtype=np.min_scalar_type(size + _STRIP_WIDTH)
    )
    strip_lengths = np.full(counts.sum(), _STRIP_WIDTH, np.uint8)
    strip_lengths[np.cumsum(counts)[counts > 0] - 1] = (
        lengths - (counts - 1) * _STRIP_WIDTH
    )[counts > 0]
    strips = np.tile(padding, (len(strip_lengths), 1))
    strips[np.arange(_STRIP_WIDTH, dtype=np.uint8) < strip_lengths[:, None]] = seeds
    return strips, counts


def _saturate_frequencies(
    frequencies: np.ndarray,
    documents: np.ndarray,
    lengths: np.ndarray,
    mean_length: float,
) -> np.ndarray:
    length_norm = K1 * (1 - B + B * lengths / mean_length)
    return frequencies * (K1 + 1) / (frequencies + length_norm[documents])


def _topics_from_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    topics = np.zeros(len(offsets) - 1, np.int64)
    has_terms = np.diff(offsets) > 0
    topics[has_terms] = (
        np.minimum.reduceat(hashes, offsets[:-1][has_terms]) % NUM_TOPICS
    )
    return topics


def _postings(hashes: np.ndarray, offsets: np.ndarray) -> _Postings:
    lengths = np.diff(offsets)
    occurrences = np.sort(
        hashes.view(np.int64) << _DOCUMENT_BITS
        | np.repeat(np.arange(len(lengths)), lengths)
    )
    starts = run_starts(occurrences)
    terms = occurrences[starts] >> _DOCUMENT_BITS
    documents = occurrences[starts] & (1 << _DOCUMENT_BITS) - 1
    return _Postings(
        terms, documents, np.diff(starts, append=len(occurrences)), lengths
    )
