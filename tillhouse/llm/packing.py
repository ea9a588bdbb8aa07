"""Pack documents into training sequences so that related documents share a context window."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import pack_lists, mix64
from tillhouse.llm.bm25 import (
    Bm25Index,
    CorpusStatistics,
    corpus_statistics,
    term_lists,
    assign_topics,
)
from tillhouse.llm.columns import DOC_KEY, select_with_key, text_or_empty
from tillhouse.llm.execution import (
    shuffle_hash_join,
    map_shards,
    map_slices,
    repartition_if_small,
    stored,
)
from tillhouse.llm.neighbours import CorpusSearch
from tillhouse.llm.tokenizing import encoder_for, read_tokenizer
from tillhouse.sources import storage

# Chains of sequences are built concurrently, so one pass over the index serves many seeds.
MAX_CHAINS = 4096
SEQUENCES_PER_CHAIN = 16
# Total matches returned per pass, across all seeds. A seed that exhausts its matches is queried again in a later pass.
MATCHES_PER_PASS = 1 << 21
LEAST_DEPTH = 64

_INDEX_SCHEMA = "slot long, doc_id long, doc_tokens long, token_ids binary, terms binary, frequencies binary"
_CHUNK_SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack the tokens into sequences of length ``window``.

    Each sequence starts with a seed document and is filled with its top unused BM25 neighbours from the whole corpus.
    The document that overflows is split, and its remainder seeds the next sequence in the chain. The index is split
    into shards of about ``shard_bytes``. A single shard is packed in one task. With multiple shards, many chains are
    built concurrently and their seeds are broadcast to all shards, so the cost is O(sequences * documents). Once all
    documents are assigned, the chains' partial sequences are concatenated, leaving at most one short sequence per shard.

    Returns one row per chunk: ``doc_id``, its token offset in the document (``start``), its ``length``, its
    ``token_ids`` as little-endian 32-bit integers, ``doc_tokens``, and its ``offset`` in sequence ``sequence_id``.
    Other input columns are ignored. Null or empty text yields only the end token, and long text spans as many
    sequences as needed. Rows are deduplicated on id and text, and null ids are preserved. Score ties are broken by
    ascending id, or by shard, topic and then id when there are multiple shards. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = select_with_key(docs, F.col("doc_id").cast("long"), text_or_empty())
    definition = read_tokenizer(tokenizer_path)
    statistics = corpus_statistics(repartition_if_small(texts))
    add_shard = partial(
        _with_shard, topic_bytes=statistics.topic_bytes, shard_bytes=shard_bytes
    )
    shards = (
        map_slices(
            texts,
            "text",
            add_shard,
            "id long, variant long, doc_id long, text string, topic long, shard long",
        )
        .repartition("shard")
        .withColumn(
            "copy",
            F.row_number().over(
                Window.partitionBy("shard", *DOC_KEY).orderBy("doc_id")
            ),
        )
        .filter(F.col("copy") == 1)
    )
    if statistics.topic_bytes.sum() <= shard_bytes:
        pack = partial(
            _pack_shard,
            definition=definition,
            statistics=statistics,
            end_id=end_id,
            window=window,
        )
        return map_shards(shards, pack, _CHUNK_SCHEMA)
    index = stored(
        map_shards(
            shards,
            partial(_index_shard, definition=definition, end_id=end_id),
            _INDEX_SCHEMA,
        )
    )
    return _pack_across_shards(index, statistics, window)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Combine chunks into one training row per ``sequence_id``, with ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets")
    )


def _with_shard(
    docs: pa.RecordBatch, topic_bytes: np.ndarray, shard_bytes: int
) -> pa.RecordBatch:
    """Add ``topic`` and ``shard`` columns. Topics occupy consecutive byte ranges, so a large one spans many shards."""
    topics = assign_topics(docs["text"])
    hashes = mix64(
        (docs["id"].to_numpy() + docs["variant"].to_numpy()).view(np.uint64)
    ).view(np.int64)
    positions = np.cumsum(topic_bytes)[topics] - 1 - hashes % topic_bytes[topics]
    return docs.append_column("topic", pa.array(topics)).append_column(
        "shard", pa.array(positions // shard_bytes)
    )


def _pack_shard(
    docs: pa.Table,
    definition: str,
    statistics: CorpusStatistics,
    end_id: int,
    window: int,
) -> pa.Table:
    docs = docs.sort_by([(name, "ascending") for name in DOC_KEY])
    texts = docs["text"].combine_chunks()
    token_ids = encoder_for(definition).encode(texts)
    lengths = token_ids.value_lengths().to_numpy().astype(np.int64) + 1
    order = _retrieval_order(Bm25Index(texts, statistics), lengths, window)

    ordered_ids = token_ids.take(order)
    stream = np.insert(
        ordered_ids.flatten().to_numpy(), ordered_ids.offsets.to_numpy()[1:], end_id
    ).astype("<u4")
    doc_starts = np.cumsum(lengths[order]) - lengths[order]
    chunk_starts = np.union1d(doc_starts, np.arange(0, len(stream), window))
    doc_indices = np.searchsorted(doc_starts, chunk_starts, side="right") - 1
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(order[doc_indices]),
            "start": chunk_starts - doc_starts[doc_indices],
            "length": np.diff(chunk_starts, append=len(stream)),
            "token_ids": pa.array(
                [chunk.tobytes() for chunk in np.split(stream, chunk_starts[1:])],
                pa.binary(),
            ),
            "doc_tokens": lengths[order[doc_indices]],
            "sequence_id": docs["shard"][0].as_py() << 32 | chunk_starts // window,
            "offset": chunk_starts % window,
        }
    )


def _retrieval_order(index: Bm25Index, lengths: np.ndarray, window: int) -> np.ndarray:
    """Return the document indices in packing order."""
    is_unused = np.ones(len(lengths), bool)
    order: list[int] = []
    filled = 0
    while len(order) < len(lengths):
        for document in (
            index.neighbours(order[-1], is_unused) if filled else [is_unused.argmax()]
        ):
            order.append(document)
            is_unused[document] = False
            filled += lengths[document]
            if filled >= window:
                break
        filled %= window
    return np.array(order)


def _index_shard(docs: pa.Table, definition: str, end_id: int) -> pa.Table:
    """Tokenize and index one shard, sorted by topic so that similar documents stay together even when scores tie."""
    docs = docs.sort_by([(name, "ascending") for name in ("topic", *DOC_KEY)])
    texts = docs["text"].combine_chunks()
    token_ids = encoder_for(definition).encode(texts)
    lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
    stream = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(lengths), end_id
    ).astype("<u4")
    return pa.table(
        {
            "slot": docs["shard"][0].as_py() << 32 | np.arange(len(docs)),
            "doc_id": docs["doc_id"],
            "doc_tokens": lengths + 1,
            "token_ids": pack_lists(stream, lengths + 1),
            **term_lists(texts),
        }
    )


def _pack_across_shards(
    index: DataFrame, statistics: CorpusStatistics, window: int
) -> DataFrame:
    spark = index.sparkSession
    search = CorpusSearch(index, statistics)
    num_chains = min(
        max(search.shards, search.tokens // (window * SEQUENCES_PER_CHAIN)), MAX_CHAINS
    )
    filled = np.zeros(num_chains, np.int64)
    scratch_dir = storage.create_scratch_folder(spark, "places")
    with storage.keeping_last_step(spark):
        for pass_index, assignments in enumerate(_grow_chains(search, filled, window)):
            pq.write_table(assignments, buffer := pa.BufferOutputStream())
            storage.write_bytes(
                spark,
                f"{scratch_dir}/{pass_index}.parquet",
                buffer.getvalue().to_pybytes(),
            )
    docs = shuffle_hash_join(
        index.drop("terms", "frequencies"),
        spark.read.parquet(scratch_dir),
        ["slot"],
        "inner",
    )
    split_docs = partial(
        _split_into_chunks,
        filled=filled,
        chains_per_tail=-(-num_chains // search.shards),
        window=window,
    )
    return map_slices(docs, "token_ids", split_docs, _CHUNK_SCHEMA)


def _grow_chains(
    search: CorpusSearch, filled: np.ndarray, window: int
) -> Iterator[pa.Table]:
    """Assign each document a ``chain`` and ``position``, yielding one table per pass.

    The per-chain token counts in ``filled`` are updated in place. Within a pass, seeds pick sequentially from the top
    of their corpus-wide rankings, so each pick is the seed's best match among the documents still unused. Every seed
    picks once before any picks again, so that one seed's nearest neighbour is not consumed as filler by another.
    """
    seeds = np.zeros(len(filled), np.int64)
    depth = MATCHES_PER_PASS // MAX_CHAINS
    assignments = []

    def append_document(chain: int, document: int, length: int) -> bool:
        """Append the document to the chain and return whether it fills the current sequence."""
        remaining_capacity = window - filled[chain] % window
        assignments.append((document, chain, filled[chain]))
        search.is_unused[document] = False
        filled[chain] += length
        return length >= remaining_capacity

    def append_matches(
        chain: int, documents: np.ndarray, lengths: np.ndarray, limit: int
    ) -> int | None:
        """Append up to ``limit`` unused matches. Return the rank of the one that fills the sequence, if any."""
        for rank in np.flatnonzero(search.is_unused[documents])[:limit]:
            if append_document(chain, documents[rank], lengths[rank]):
                seeds[chain] = documents[rank]
                return rank
        return None

    while search.is_unused.any():
        search.forget_used(seeds, search.tokens - filled.sum())
        depth = min(max(depth, LEAST_DEPTH), MATCHES_PER_PASS)
        chains = np.argsort(filled, kind="stable")[: MATCHES_PER_PASS // depth]
        is_open = filled[chains] % window > 0
        unused = np.flatnonzero(search.is_unused)
        chains_to_seed = chains[~is_open][: len(unused)]
        seeds[chains_to_seed] = unused[
            np.linspace(
                0, len(unused), len(chains_to_seed), endpoint=False, dtype=np.int64
            )
        ]
        chains = np.concatenate([chains_to_seed, chains[is_open]])
        for chain, length in zip(chains_to_seed, search.lengths(seeds[chains_to_seed])):
            append_document(chain, seeds[chain], length)

        is_open = filled[chains] % window > 0
        final_ranks = []
        if is_open.any() and search.is_unused.any():
            pending = dict(
                zip(chains[is_open], search.neighbours(seeds[chains[is_open]], depth))
            )
            for limit in (1, depth):
                for chain in list(pending):
                    if (
                        rank := append_matches(chain, *pending[chain], limit)
                    ) is not None:
                        final_ranks.append(rank)
                        del pending[chain]
            depth = 2 * int(np.quantile(final_ranks + [depth] * len(pending), 0.75))
        documents, chain_ids, positions = np.array(assignments).T
        assignments.clear()
        yield pa.table(
            {"slot": search.slots(documents), "chain": chain_ids, "position": positions}
        )


def _split_into_chunks(
    docs: pa.RecordBatch, filled: np.ndarray, chains_per_tail: int, window: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, merging adjacent chains' partial sequences into extra tail chains."""
    remainders = filled % window
    remainder_starts = (filled - remainders).tolist()
    tail_offsets = (np.cumsum(remainders) - remainders).tolist()
    chunks = {
        name: []
        for name in (
            "row",
            "start",
            "length",
            "token_ids",
            "doc_tokens",
            "sequence_id",
            "offset",
        )
    }
    for row, doc in enumerate(docs.to_pylist()):
        start = 0
        while start < doc["doc_tokens"]:
            chain = doc["chain"]
            position = doc["position"] + start
            if position >= remainder_starts[chain]:
                tail = chain // chains_per_tail
                position += (
                    tail_offsets[chain]
                    - tail_offsets[tail * chains_per_tail]
                    - remainder_starts[chain]
                )
                chain = len(filled) + tail
            sequence, offset = divmod(position, window)
            length = min(doc["doc_tokens"] - start, window - offset)
            token_ids = doc["token_ids"][4 * start : 4 * (start + length)]
            chunk = (
                row,
                start,
                length,
                token_ids,
                doc["doc_tokens"],
                chain << 32 | sequence,
                offset,
            )
            for column, value in zip(chunks.values(), chunk):
                column.append(value)
            start += length
    doc_ids = docs["doc_id"].take(chunks.pop("row"))
    return pa.record_batch({"doc_id": doc_ids, **chunks})
