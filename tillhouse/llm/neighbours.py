"""Batched top-k BM25 search of a materialized corpus for the unused neighbours of seed documents.

The index has one row per document: its ``slot`` (shard * 2^32 + position in the shard), ``doc_tokens``, and the
columns of ``term_lists``. Documents are numbered from 0 in slot order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import pack_lists, positions_within_groups, unpack_lists
from tillhouse.llm.bm25 import CorpusStatistics, SeedBlock, seed_entries, seed_lists
from tillhouse.llm.execution import (
    collect_as_arrow,
    map_batches,
    map_shards,
    map_slices,
    slice_batches,
    stored,
)
from tillhouse.operators.joins import isin_integers

# The number of scores that a task computes at a time.
SCORE_CELLS = 1 << 21
# Below this many tokens, rescanning used documents is cheaper than rewriting the index without them.
LEAST_REWRITTEN_TOKENS = 1 << 24
_LOW_BITS = (1 << 32) - 1
# Every task returns matches for every seed, so use only enough tasks to balance the load.
_TASKS_PER_CORE = 3
_MERGE_GROUPS = 256
_TERM_GROUPS = 32
_MATCHES_SCHEMA = "shard long, seed long, ranks binary, lengths binary"


class CorpusSearch:
    """Distributed BM25 search. The driver keeps one ``is_unused`` flag per document; documents stay on executors."""

    def __init__(self, index: DataFrame, statistics: CorpusStatistics) -> None:
        self._index, self._statistics = index, statistics
        shard_totals = index.groupBy(F.shiftright("slot", 32)).agg(
            F.count("*"), F.sum("doc_tokens")
        )
        shards, doc_counts, token_counts = (
            column.to_numpy() for column in collect_as_arrow(shard_totals).columns
        )
        self._firsts = np.append(
            0, np.cumsum(np.bincount(shards, doc_counts).astype(np.int64))
        )
        self.shards = len(shards)
        self.tokens = int(token_counts.sum())
        self.is_unused = np.ones(doc_counts.sum(), bool)
        self._lists, self._listed_tokens = (
            index.select("slot", "doc_tokens", "terms", "frequencies"),
            self.tokens,
        )

    def forget_used(self, seeds: np.ndarray, unused_tokens: int) -> None:
        """Compact the index once at least half of its tokens are used. Retain ``seeds``, which are still queried."""
        if self._listed_tokens < max(2 * unused_tokens, LEAST_REWRITTEN_TOKENS):
            return
        keep_mask = self.is_unused.copy()
        keep_mask[seeds] = True
        filter_rows = partial(
            _filter_by_bitmap,
            firsts=self._firsts,
            bits=np.packbits(keep_mask, bitorder="little"),
        )
        compacted = map_batches(
            self._lists, filter_rows, f"{self._lists.schema.toDDL()}, document long"
        )
        self._lists, self._listed_tokens = (
            stored(compacted.drop("document")),
            unused_tokens,
        )

    def slots(self, documents: np.ndarray) -> np.ndarray:
        shards = np.searchsorted(self._firsts, documents, side="right") - 1
        return shards << 32 | documents - self._firsts[shards]

    def lengths(self, documents: np.ndarray) -> np.ndarray:
        """Return each document's ``doc_tokens``, in input order."""
        slots = self.slots(documents)
        lengths = dict(
            self._lists.filter(isin_integers("slot", slots.tolist()))
            .select("slot", "doc_tokens")
            .collect()
        )
        return np.array([lengths[slot] for slot in slots], np.int64)

    def neighbours(
        self, seeds: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each seed's top ``depth`` unused documents across all shards, with their token counts.

        Seeds must be distinct. Matches are sorted by descending score, with ties broken by document number.
        """
        sc = self._index.sparkSession.sparkContext
        unused_bits = np.packbits(self.is_unused, bitorder="little")
        request = sc.broadcast(
            (
                self._seed_lists(seeds),
                len(seeds),
                self._statistics,
                self._firsts,
                unused_bits,
            )
        )
        try:
            search = partial(_search_partition, request=request, depth=depth)
            matches = map_batches(
                self._lists.coalesce(_TASKS_PER_CORE * sc.defaultParallelism),
                search,
                _MATCHES_SCHEMA,
            )
            merge = partial(_merge, depth=depth)
            merged = collect_as_arrow(
                map_shards(
                    matches, merge, "seed long, documents binary, lengths binary"
                )
            )
        finally:
            request.destroy()
        for row in np.argsort(merged["seed"].to_numpy()):
            documents = np.frombuffer(merged["documents"][row].as_buffer(), np.uint32)
            yield documents, np.frombuffer(merged["lengths"][row].as_buffer(), np.int32)

    def _seed_lists(self, seeds: np.ndarray) -> pa.Table:
        """Build the seeds' inverted index on the executors, since peak memory is many times the result size."""
        slots = self.slots(seeds)
        order = np.argsort(slots)

        def partition_by_term(docs: pa.RecordBatch) -> pa.RecordBatch:
            seed_indices = order[
                np.searchsorted(slots, docs["slot"].to_numpy(), sorter=order)
            ]
            entries = seed_entries(docs["terms"], seed_indices, _TERM_GROUPS)
            return pa.record_batch(
                {"shard": np.arange(_TERM_GROUPS), "entries": entries}
            )

        def build_postings(group: pa.Table) -> pa.Table:
            return pa.table(seed_lists(group["entries"].combine_chunks(), len(slots)))

        seed_docs = self._lists.filter(isin_integers("slot", slots.tolist())).select(
            "slot", "terms"
        )
        groups = map_slices(
            seed_docs, "terms", partition_by_term, "shard long, entries binary"
        )
        return collect_as_arrow(
            map_shards(
                groups,
                build_postings,
                "vocabulary binary, lengths binary, seeds binary",
            )
        )


class TopKMatches:
    """Tracks the top ``depth`` ranks per seed. A rank packs the score's bits above the bit-inverted document number.

    Once a seed has ``depth`` matches, a score that cannot displace the lowest is rejected with a single comparison.
    """

    def __init__(self, seeds: int, depth: int, step: int) -> None:
        self._depth = depth
        self._ranks = np.full((seeds, 2 * depth + step), -1)
        self._held = np.zeros(seeds, np.int64)
        self._least = np.full(seeds, -1)

    def offer(self, scores: np.ndarray, documents: np.ndarray) -> int:
        """Add scores for up to ``step`` documents, one row each. Return the number of scores that passed the cutoff."""
        score_bits = scores.view(np.int32)
        inverted = ~documents & _LOW_BITS
        num_seeds = len(self._held)
        thresholds = ((self._least - inverted.max()) >> 32).astype(np.int32)
        cells = np.flatnonzero(score_bits > thresholds)
        rows = cells // num_seeds
        seeds = cells - rows * num_seeds
        ranks = score_bits.take(cells).astype(np.int64) << 32 | inverted.take(rows)
        order = np.argsort(seeds.astype(np.min_scalar_type(num_seeds)), kind="stable")
        counts = np.bincount(seeds, minlength=num_seeds)
        offsets = np.arange(num_seeds) * self._ranks.shape[1] + self._held
        self._ranks.put(
            offsets.repeat(counts) + positions_within_groups(counts), ranks.take(order)
        )
        self._held += counts
        if self._held.max() >= 2 * self._depth:
            self.greatest()
        return len(cells)

    def greatest(self) -> np.ndarray:
        """Prune to the top ``depth`` ranks and return them unsorted, one row per seed."""
        buffered = self._ranks[:, : self._held.max()]
        excess = buffered.shape[1] - self._depth
        if excess > 0:
            buffered.partition(excess)
            buffered[:, : self._depth] = buffered[:, excess:]
            buffered[:, self._depth :] = -1
            self._held[:], self._least[:] = self._depth, buffered[:, 0]
        return buffered[:, : self._depth]


def _search_partition(
    batches: Iterable[pa.RecordBatch], request: Broadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield each seed's top ``depth`` matches within one partition."""
    postings, num_seeds, statistics, shard_offsets, unused_bits = request.value
    block = SeedBlock(postings, num_seeds, statistics)
    step = max(SCORE_CELLS // max(block.size, block.dense_terms), 1)
    matches = TopKMatches(num_seeds, depth, step)
    doc_numbers = []
    lengths = []
    for batch in slice_batches(
        _filter_by_bitmap(batches, shard_offsets, unused_bits), "terms"
    ):
        for start in range(0, len(batch), step):
            docs = batch.slice(start, step)
            doc_numbers.append(docs["document"].to_numpy())
            lengths.append(docs["doc_tokens"].to_numpy().astype(np.int32))
            matches.offer(
                block.scores(docs["terms"], docs["frequencies"]), doc_numbers[-1]
            )
    if doc_numbers:
        top_ranks = matches.greatest()
        doc_numbers = np.concatenate(doc_numbers)
        positions = pc.index_in(
            pa.array(~top_ranks.ravel() & _LOW_BITS), pa.array(doc_numbers)
        ).to_numpy()
        yield _build_matches_batch(
            np.arange(block.size), top_ranks, np.concatenate(lengths)[positions]
        )


def _filter_by_bitmap(
    batches: Iterable[pa.RecordBatch], firsts: np.ndarray, bits: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose bit is set, add their number as a ``document`` column, and sort each batch longest first.

    Documents of similar length are scored fastest together, and the high scores of long ones prune later candidates.
    """
    for batch in batches:
        slots = batch["slot"].to_numpy()
        documents = firsts[slots >> 32] + (slots & _LOW_BITS)
        selected_rows = np.flatnonzero(bits[documents >> 3] >> (documents & 7) & 1)
        longest_first = np.argsort(
            -pc.binary_length(batch["terms"]).to_numpy()[selected_rows], kind="stable"
        )
        yield batch.append_column("document", pa.array(documents)).take(
            selected_rows[longest_first]
        )


def _merge(matches: pa.Table, depth: int) -> pa.Table:
    """Merge matches into each seed's top ``depth``. The reshape relies on a task returning equally many per seed."""
    matches = matches.sort_by("seed")
    seeds = np.unique(matches["seed"].to_numpy())
    ranks = unpack_lists(matches["ranks"].combine_chunks(), np.int64)[0].reshape(
        len(seeds), -1
    )
    lengths = unpack_lists(matches["lengths"].combine_chunks(), np.int32)[0].reshape(
        len(seeds), -1
    )
    top_indices = np.argsort(-ranks)[:, :depth]
    counts = np.full(len(seeds), top_indices.shape[1])
    documents = pack_lists(
        (~np.take_along_axis(ranks, top_indices, 1) & _LOW_BITS).astype(np.uint32),
        counts,
    )
    lengths = pack_lists(np.take_along_axis(lengths, top_indices, 1), counts)
    return pa.table({"seed": seeds, "documents": documents, "lengths": lengths})


def _build_matches_batch(
    seeds: np.ndarray, ranks: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    counts = np.full(len(seeds), ranks.shape[1])
    packed_columns = {
        "ranks": pack_lists(ranks, counts),
        "lengths": pack_lists(lengths, counts),
    }
    return pa.record_batch(
        {"shard": seeds % _MERGE_GROUPS, "seed": seeds, **packed_columns}
    )
