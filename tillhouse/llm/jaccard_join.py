"""An exact Jaccard self-join on word shingles that groups near-duplicate documents.

Candidates come from prefix filtering: two similar sets share several of their rarest shingles, their *prefix*. Each
prefix shingle found in two or more documents maps to a *bucket* (the ``home`` column), identified by the first of
those documents, and a document is assigned to the buckets of its shingles. Similar documents are guaranteed to share
a bucket, usually just one, while documents with no candidates are skipped. Buckets are hashed into shards, where
``divide_skip`` finds the edges. Candidate pairs are never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    DOC_KEY,
    doc_id_from_key,
    select_with_key,
    nest_rows_with_key,
    text_or_empty,
)
from tillhouse.llm.divide_skip import join_components
from tillhouse.llm.execution import (
    shuffle_hash_join,
    skew_join,
    map_shards,
    map_slices,
    repartition_if_small,
    stored,
)
from tillhouse.llm.groups import with_component, with_group_id
from tillhouse.llm.shingles import shingle_sets, estimate_word_frequencies
from tillhouse.operators.components import connected_components

# Extend the minimal prefix by one shingle for every this many shingles in the set. Each extra shingle raises the
# required prefix overlap by one, which filters out documents that only have a phrase in common.
SHINGLES_PER_WITNESS = 48
SHARD_SHINGLES = 250_000


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Group documents into connected components, linking those whose shingle sets meet the Jaccard ``similarity``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by their 64-bit hashes.
    ``shard_shingles`` sets the index size per task and does not affect the result.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the component, for every input row.
    Other input columns are ignored. A text with fewer than ``shingle_words`` words forms one shingle, a null or blank
    text has no shingles and never matches, and long texts are not truncated. The threshold is inclusive. Repeated
    rows are treated as exact duplicates. Rows with a null id are matched as usual, and ``component_id`` is null only
    if every id in the group is null. Empty input yields an empty result.
    """
    labelled = _assign_group_ids(docs, shingle_words, similarity, shard_shingles)
    return labelled.select(
        doc_id_from_key(F.struct(*DOC_KEY)).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        doc_id_from_key(F.col("group_id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` group, preserving all columns.

    If several texts share that id, the one with the smallest hash is kept. Repeated rows are deduplicated.
    """
    labelled = _assign_group_ids(docs, shingle_words, similarity, shard_shingles)
    canonical_keys = stored(
        labelled.filter(F.struct(*DOC_KEY) == F.col("group_id"))
        .groupBy(*DOC_KEY)
        .count()
    )
    canonical_docs = shuffle_hash_join(
        nest_rows_with_key(docs), canonical_keys, DOC_KEY, "left_semi"
    )
    has_duplicate_keys = not canonical_keys.filter(F.col("count") > 1).isEmpty()
    return (
        canonical_docs.dropDuplicates(list(DOC_KEY))
        if has_duplicate_keys
        else canonical_docs
    ).select("row.*")


@dataclass(frozen=True)
class _SimilarityConfig:
    """Parameters that executor tasks need to compare texts."""

    shingle_words: int
    similarity: Fraction
    commonness: np.ndarray

    def describe(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each shingle set's ``size``, ``digest``, ``prefix`` and minimum prefix overlap (``witnesses``).

        A set shares at least t = ceil(similarity * size) shingles with any match, so its first size - t + k shingles
        contain the first k shared ones. The match has at least t shingles, which gives a lower bound on its own k.
        """
        sets = shingle_sets(docs["text"], self.shingle_words, self.commonness)
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlaps = -(
            -sizes * self.similarity.numerator // self.similarity.denominator
        )
        prefix_lengths = np.minimum(
            sizes - min_overlaps + 1 + sizes // SHINGLES_PER_WITNESS, sizes
        )
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        )
        offsets = pa.array(np.append(0, np.cumsum(prefix_lengths)), pa.int32())
        return pa.record_batch(
            {
                **{name: docs[name] for name in DOC_KEY},
                "size": sizes,
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "witnesses": 1 + min_overlaps // SHINGLES_PER_WITNESS,
                "prefix": pa.ListArray.from_arrays(offsets, prefixes.view(np.int64)),
            }
        )

    def link(self, shard: pa.Table) -> pa.Table:
        """Return the edges (``a``, ``b``) that merge components within a shard, at most one per component."""
        shard = shard.sort_by([("typicality", "descending"), ("node", "ascending")])
        old_labels = shard["component"].to_numpy()
        sets = shingle_sets(
            shard["text"].combine_chunks(), self.shingle_words, self.commonness
        )
        new_labels = join_components(sets, old_labels, self.similarity)
        merged_labels, first_indices = np.unique(
            old_labels[old_labels != new_labels], return_index=True
        )
        return pa.table(
            {
                "a": merged_labels,
                "b": new_labels[old_labels != new_labels][first_indices],
            }
        )


def _assign_group_ids(
    docs: DataFrame, shingle_words: int, similarity: float, shard_shingles: int
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``size`` and ``group_id``, the minimum key in its group."""
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and similarity above 0 and at most 1"
        )
    texts = select_with_key(docs, text_or_empty())
    repartitioned = repartition_if_small(texts)
    config = _SimilarityConfig(
        shingle_words,
        Fraction(similarity).limit_denominator(10**6),
        estimate_word_frequencies(repartitioned),
    )
    schema = "id long, variant long, size long, digest binary, witnesses long, prefix array<long>"
    signatures = map_slices(repartitioned, "text", config.describe, schema)
    sets = stored(
        signatures.withColumns(
            {"node": F.monotonically_increasing_id(), "prefix_size": F.size("prefix")}
        )
    )

    # Collapse documents with identical shingle sets into one class, represented by its minimum node id.
    non_empty = sets.filter(F.col("size") > 0)
    class_aggs = (
        F.min("node").alias("node"),
        F.min(F.struct(*DOC_KEY)).alias("id"),
        F.count("*").alias("count"),
    )
    classes = stored(
        non_empty.groupBy("digest", "size", "prefix_size", "witnesses").agg(*class_aggs)
    )
    components = _find_bucket_components(
        texts, _assign_buckets(non_empty, classes), config, shard_shingles
    )

    groups = stored(
        with_group_id(classes, components).select("digest", "group_id", "count")
    )
    labelled = skew_join(
        non_empty.select(*DOC_KEY, "size", "digest"), groups, ["digest"]
    ).select(*DOC_KEY, "size", "group_id")
    return labelled.union(
        sets.filter(F.col("size") == 0).select(*DOC_KEY, "size", F.struct(*DOC_KEY))
    )


def _assign_buckets(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Return one row per class and bucket (``home``) that may contain a match for it."""
    postings = sets.select("node", F.explode("prefix").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("count"), F.min("node").alias("home")
    )
    sorted_buckets = F.sort_array(F.collect_list(F.struct("count", "shingle", "home")))[
        "home"
    ].alias("homes")
    shared_postings = skew_join(
        postings, stored(shingle_stats.filter(F.col("count") > 1)), ["shingle"]
    )
    # Matches share at least `witnesses` posting lists, so each can safely skip its `witnesses - 1` longest ones.
    num_required = F.size("homes") - F.col("witnesses") + 1
    return stored(
        shared_postings.groupBy("node")
        .agg(sorted_buckets)
        .join(classes, "node")
        .select(
            "id.*",
            "node",
            "size",
            (F.size("homes") / F.col("prefix_size")).alias("typicality"),
            F.explode(
                F.array_distinct(
                    F.slice("homes", 1, F.greatest(num_required, F.lit(0)).cast("int"))
                )
            ).alias("home"),
        )
    )


def _find_bucket_components(
    texts: DataFrame, assignments: DataFrame, config: _SimilarityConfig, capacity: int
) -> DataFrame:
    """Find matches within each bucket and return the connected components they form.

    A bucket over ``capacity`` is split into tiles, and its pivot (the member with the highest ``typicality``) is
    replicated to each one. This merges a large group of near-duplicates in linear time. A second pass compares
    members outside the bucket's largest component against every tile.
    """
    pivot = F.max_by("node", F.struct("typicality", "node")).alias("pivot")
    buckets = assignments.groupBy("home").agg(
        F.count("*").alias("count"), F.sum("size").alias("load"), pivot
    )
    buckets = stored(buckets.filter(F.col("count") > 1))
    total_load, max_load = buckets.agg(F.sum("load"), F.max("load")).first()
    assignments = stored(skew_join(assignments, buckets, ["home"]).drop("count"))

    def find_edges(df: DataFrame) -> DataFrame:
        sharded = df.select(
            "node",
            "component",
            "typicality",
            "text",
            F.explode("shards").alias("shard"),
        )
        return stored(map_shards(sharded, config.link, "a long, b long"))

    num_tiles = F.ceil(F.col("load") / capacity)
    is_oversized = F.col("load") > capacity
    is_pivot = F.col("node") == F.col("pivot")
    tile_ids = F.when(is_pivot, F.sequence(F.lit(0), num_tiles - 1)).otherwise(
        F.array(_tile_id(num_tiles))
    )
    shard_id = F.pmod(F.hash("home") + F.col("tile"), (total_load or 0) // capacity + 1)
    shards_by_node = (
        assignments.withColumn("tile", F.explode(tile_ids))
        .groupBy(*DOC_KEY, "node", "typicality")
        .agg(F.collect_set(shard_id).alias("shards"), F.max("load").alias("load"))
    )
    candidates = stored(
        shuffle_hash_join(texts, shards_by_node, DOC_KEY, "inner")
        .distinct()
        .drop(*DOC_KEY)
    )
    components = connected_components(
        find_edges(candidates.withColumn("component", F.col("node")))
    )
    if (max_load or 0) <= capacity:
        return components
    pair_shards = _shard_by_tile_pair(
        stored(with_component(assignments.filter(is_oversized), components)), capacity
    )
    shards_by_node = pair_shards.groupBy("node", "component").agg(
        F.collect_set("shard").alias("shards")
    )
    new_edges = find_edges(
        shuffle_hash_join(
            candidates.filter(is_oversized).drop("shards"),
            shards_by_node,
            ["node"],
            "inner",
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def _shard_by_tile_pair(assignments: DataFrame, capacity: int) -> DataFrame:
    """Assign bucket members to one ``shard`` per tile pair, skipping pairs entirely within the largest component."""
    component_stats = assignments.groupBy("home", "component").agg(
        F.sum("size").alias("load"), F.count("*").alias("count")
    )
    buckets = component_stats.groupBy("home").agg(
        F.max_by("component", "load").alias("largest"),
        F.ceil(F.max("load") / capacity).alias("inner_tiles"),
        F.ceil((F.sum("load") - F.max("load")) / capacity).alias("outer_tiles"),
        F.sum("count").alias("count"),
    )
    num_inner = F.col("inner_tiles")
    num_outer = F.col("outer_tiles")
    in_largest = F.col("component") == F.col("largest")
    tile_id = F.when(in_largest, num_outer + _tile_id(num_inner)).otherwise(
        _tile_id(num_outer)
    )
    paired_tiles = F.sequence(
        F.lit(0), F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return (
        skew_join(assignments, stored(buckets.filter(num_outer > 0)), ["home"])
        .select(
            "home",
            "node",
            "component",
            tile_id.alias("tile"),
            F.explode(paired_tiles).alias("other"),
        )
        .withColumn(
            "shard",
            F.xxhash64("home", F.least("tile", "other"), F.greatest("tile", "other")),
        )
    )


def _tile_id(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_tiles)
