"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of the minimum match length. Its *anchor* is a shorter substring selected by a minimizer,
which depends only on content, so equal windows have equal anchors. Text with unique anchors cannot repeat and is
never sorted. Each repeated anchor is assigned a bucket (the ``home`` column), identified by one of the text blocks
containing it, and all its windows are shuffled to that bucket. Adjacent anchors in a duplicated passage share a
bucket, so the passage is shuffled as a single *excerpt*. A suffix array over a bucket's excerpts then identifies
exactly which windows repeat.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import uint64_windows, run_starts, mix64, text_bytes
from tillhouse.llm.columns import DOC_KEY, digest, select_with_key, let
from tillhouse.llm.execution import (
    shuffle_hash_join,
    skew_join,
    map_shards,
    map_slices,
    repartition_if_small,
    stored,
)
from tillhouse.llm.suffix_array import adjacent_common_prefixes, sort_suffixes

# Long texts are scanned in overlapping chunks, identified by document key and byte offset.
CHUNK_KEY = (*DOC_KEY, "base")
CHUNK_WINDOWS = 1 << 18
BUCKET_WINDOWS = 1 << 12
SEGMENT_WINDOWS = 1 << 8
SHARD_BYTES = 1 << 19


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, anchor_bytes: int = 64, crowd: int = 256
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and repeats within a document. ``anchor_bytes`` and
    ``crowd`` affect only performance. An anchor that occurs more than ``crowd`` times is a hot key that would skew
    its bucket, so its excerpts are deduplicated and searched again using each full window as its own anchor.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    exclusive ``end``) and the ``kept`` bytes, which may contain partial UTF-8 characters. Other input columns are
    ignored. Null text is treated as empty, long texts are not truncated, null ids are treated like any other id,
    and duplicate rows count as repeats of each other. Empty input returns an empty DataFrame.
    """
    if not 8 <= anchor_bytes <= min_bytes:
        raise ValueError("anchor_bytes must be from 8 to min_bytes")
    texts = select_with_key(
        docs, "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data")
    )
    chunk_offsets = F.sequence(
        F.lit(0),
        F.greatest(F.length("data") - min_bytes, F.lit(0)),
        F.lit(CHUNK_WINDOWS),
    )
    chunks = (
        texts.filter(F.length("data") >= min_bytes)
        .select(
            *DOC_KEY,
            F.explode(chunk_offsets).alias("base"),
            F.lit(1).cast("long").alias("copies"),
            "data",
        )
        .withColumn(
            "data",
            F.substring("data", F.col("base") + 1, CHUNK_WINDOWS + min_bytes - 1),
        )
    )
    windows = _find_repeated_windows(chunks, min_bytes, anchor_bytes, crowd)
    byte_span = F.struct(
        F.col("first").alias("start"), (F.col("last") + min_bytes).alias("end")
    )
    merged_spans = _merged(
        F.collect_set(byte_span),
        "end",
        lambda left, right: right["start"] <= left["end"],
    )
    spans = stored(windows.groupBy(*DOC_KEY).agg(merged_spans.alias("spans")))
    return shuffle_hash_join(texts, spans, DOC_KEY, "left").select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.when(F.col("spans").isNull(), F.col("data"))
        .otherwise(_bytes_outside(F.col("spans")))
        .alias("kept"),
    )


def _find_repeated_windows(
    pieces: DataFrame, length: int, anchor_bytes: int, crowd: int
) -> DataFrame:
    """Return the start offsets of repeated windows as inclusive (``first``, ``last``) ranges, keyed by ``DOC_KEY``."""
    excerpts = stored(_extract_candidate_excerpts(pieces, length, anchor_bytes, crowd))
    # Deduplicate excerpts before sorting, keeping the number of copies of each.
    distinct_excerpts = stored(
        excerpts.groupBy("high", "low", "home", "data")
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("count"))
        .withColumn("size", F.length("data"))
    )
    is_skewed = F.col("home").isNull()
    total_bytes, has_skew = distinct_excerpts.agg(
        F.sum("size"), F.bool_or(is_skewed)
    ).first()
    shards = distinct_excerpts.filter(~is_skewed).withColumn(
        "shard", F.pmod("home", (total_bytes or 0) // SHARD_BYTES + 1)
    )
    matches = map_shards(
        shards,
        partial(_search_shard, length=length),
        "high long, low long, first long, last long",
    )
    if has_skew:
        skewed = (
            distinct_excerpts.filter(is_skewed)
            .select("high", "low", F.lit(0), "copies", "data")
            .toDF(*pieces.columns)
        )
        matches = stored(matches).union(
            _find_repeated_windows(skewed, length, length, crowd)
        )
    merged_ranges = _merged(
        F.collect_list(F.struct("first", "last")), "last", _is_adjacent
    )
    ranges = matches.groupBy("high", "low").agg(merged_ranges.alias("ranges"))
    ranges_with_counts = stored(
        ranges.join(distinct_excerpts.select("high", "low", "count"), ["high", "low"])
    )
    return (
        skew_join(
            excerpts.select(*CHUNK_KEY, "high", "low"),
            ranges_with_counts,
            ["high", "low"],
        )
        .select(*CHUNK_KEY, F.inline("ranges"))
        .selectExpr(*DOC_KEY, "base + first AS first", "base + last AS last")
    )


def _extract_candidate_excerpts(
    pieces: DataFrame, length: int, anchor_bytes: int, crowd: int
) -> DataFrame:
    """Return excerpts whose anchors repeat, with their digest and bucket (``home``, null for hot anchors)."""
    schema = "id long, variant long, base int, first int, last int, anchor long, repeats boolean"
    split_batch = partial(_split_by_anchor, length=length, anchor_bytes=anchor_bytes)
    segments = stored(
        map_slices(repartition_if_small(pieces), "data", split_batch, schema)
    )
    bucket = F.xxhash64(*CHUNK_KEY, F.floor(F.col("first") / BUCKET_WINDOWS))
    # When the anchor is the full window, a bucket receives only substrings of its own text, few of them distinct.
    fits_bucket = (F.count("*") <= crowd) | F.lit(anchor_bytes == length)
    anchors = stored(
        segments.groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            F.when(fits_bucket, F.min(bucket)).alias("home"),
            F.bool_or("repeats").alias("again"),
        )
        .filter((F.col("count") > 1) | F.col("again"))
        .drop("again")
    )

    def can_merge(left: Column, right: Column) -> Column:
        return _is_adjacent(left, right) & (left["home"] == right["home"])

    merged_ranges = _merged(
        F.collect_set(F.struct("first", "last", "home")), "last", can_merge
    )
    candidates = stored(
        skew_join(segments, anchors, ["anchor"])
        .groupBy(*CHUNK_KEY)
        .agg(merged_ranges.alias("stretches"))
    )
    data = F.substring(
        "data", F.col("first") + 1, F.col("last") - F.col("first") + length
    )
    return (
        shuffle_hash_join(pieces, candidates, CHUNK_KEY, "inner")
        .select(*pieces.columns, F.inline("stretches"))
        .select(
            *DOC_KEY,
            (F.col("base") + F.col("first")).alias("base"),
            "copies",
            "home",
            data.alias("data"),
        )
        .withColumns(digest("data"))
    )


def _split_by_anchor(
    pieces: pa.RecordBatch, length: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Split each chunk into ranges of windows sharing an ``anchor``, and flag whether it ``repeats`` in the range."""
    data, offsets = text_bytes(pieces["data"])
    words = uint64_windows(data)
    anchor_positions = _find_minimizers(words, length - anchor_bytes + 1)
    first = np.union1d(run_starts(anchor_positions), offsets[:-1])
    row = np.searchsorted(offsets, first, side="right") - 1
    last = np.minimum(np.append(first[1:], len(data)) - 1, offsets[row + 1] - length)
    in_bounds = first <= last
    first = first[in_bounds]
    last = last[in_bounds]
    row = row[in_bounds]

    anchor_hashes = np.zeros(len(first), np.uint64)
    anchor_starts = anchor_positions[first]
    for offset in [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]:
        anchor_hashes = mix64(anchor_hashes ^ words[anchor_starts + offset])

    # In periodic text the same anchor recurs every few bytes, so merge those consecutive ranges.
    first = first - offsets[row]
    last = last - offsets[row]
    group_starts = run_starts(row, anchor_hashes, first // SEGMENT_WINDOWS)
    group_sizes = np.diff(group_starts, append=len(row))
    source_rows = pieces.select([*CHUNK_KEY, "copies"]).take(row[group_starts])
    return pa.record_batch(
        {
            **{name: source_rows[name] for name in CHUNK_KEY},
            "first": first[group_starts].astype(np.int32),
            "last": last[group_starts + group_sizes - 1].astype(np.int32),
            "anchor": anchor_hashes[group_starts].view(np.int64),
            "repeats": group_sizes * source_rows["copies"].to_numpy() > 1,
        }
    )


def _find_minimizers(words: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of ``width`` words."""
    position_mask = np.uint64(0xFFFFFFFF)
    # Fibonacci hashing: keep the upper 32 bits of the product as the hash and store the position in the lower 32.
    min_keys = words * np.uint64(0x9E3779B97F4A7C15) & ~position_mask | np.arange(
        len(words), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        current_width += step
    return (min_keys & position_mask).view(np.int64)


def _search_shard(excerpts: pa.Table, length: int) -> pa.Table:
    """Return a shard's ranges of windows that match an adjacent suffix array entry or lie in a duplicated excerpt."""
    data, offsets = text_bytes(excerpts["data"].combine_chunks())
    row = np.repeat(np.arange(excerpts.num_rows), np.diff(offsets))
    is_window = np.arange(len(data)) + length <= offsets[row + 1]
    suffix_array = sort_suffixes(data, length)
    suffix_array = suffix_array[is_window[suffix_array]]
    equals_next = adjacent_common_prefixes(data, suffix_array, length) == length

    is_repeated = is_window & (excerpts["copies"].to_numpy() > 1)[row]
    is_repeated[suffix_array[:-1][equals_next]] = is_repeated[
        suffix_array[1:][equals_next]
    ] = True
    first, end = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    digests = excerpts.select(["high", "low"]).take(row[first])
    base = offsets[row[first]]
    return pa.table(
        {
            "high": digests["high"],
            "low": digests["low"],
            "first": first - base,
            "last": end - 1 - base,
        }
    )


def _is_adjacent(left: Column, right: Column) -> Column:
    return left["last"] + 1 == right["first"]


def _merged(
    ranges: Column, end_field: str, can_merge: Callable[[Column, Column], Column]
) -> Column:
    """Sort ranges and merge consecutive ones that satisfy ``can_merge``."""

    def is_boundary(left: Column, right: Column) -> Column:
        return ~F.coalesce(can_merge(left, right), F.lit(False))

    def merge(sorted_ranges: Column) -> Column:
        first_ranges = F.filter(
            sorted_ranges,
            lambda item, index: is_boundary(F.get(sorted_ranges, index - 1), item),
        )
        last_ranges = F.filter(
            sorted_ranges,
            lambda item, index: is_boundary(item, F.get(sorted_ranges, index + 1)),
        )
        return F.zip_with(
            first_ranges,
            last_ranges,
            lambda first, last: first.withField(end_field, last[end_field]),
        )

    return let(F.sort_array(ranges), merge)


def _bytes_outside(spans: Column) -> Column:
    """Concatenate the bytes of ``data`` outside the spans, using hex because spans may split UTF-8 characters."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length("data"))

    def extract_hex_slices(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.hex(F.substring(data, start + 1, end - start)),
        )

    return F.unhex(F.array_join(let(F.col("data"), extract_hex_slices), ""))
