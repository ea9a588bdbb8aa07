"""Exact near-duplicate detection for embeddings, using tiled comparisons in principal component order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import digest
from tillhouse.llm.execution import skew_join, map_batches, map_shards, stored
from tillhouse.llm.groups import with_group_id
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import running_totals

# Bounds the size of the principal axes, a dimensions-by-dimensions matrix sent to every task.
MAX_DIMENSIONS = 4096
NUM_STAGES = 4
# A vector is shuffled once per tile it is compared with, so tiles are as large as task memory allows.
TILE_BYTES = 32 << 20
# Left and right block sizes for comparisons within a tile pair.
STRIP_ROWS, PANEL_ROWS = 128, 4096
# Bounds are computed in single precision, so a pair is pruned only if it misses the threshold by more than this.
BOUND_SLACK = 1e-3


def group_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.95, tile_rows: int | None = None
) -> DataFrame:
    """Link vectors with double-precision cosine similarity >= ``threshold`` and find the connected components.

    Exact duplicates are collapsed first. The distinct vectors are sorted along the first principal axis and split
    into tiles of ``tile_rows``, by default the largest size that keeps all cores busy. Two tiles are compared unless
    their distance on that axis rules out a match, so the cost is quadratic for uniformly distributed vectors. Each
    task accumulates dot products from the leading components and prunes a pair once the residual norms show it cannot
    reach the threshold. Tasks emit counts and one edge per vector rather than all pairs. There are no false negatives.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the component) and ``kept``. Other input columns are ignored. Vectors that are
    null, empty, all zero or contain a null or non-finite value are never linked. Shorter vectors are zero-padded, and
    those exceeding ``MAX_DIMENSIONS`` raise ``ValueError``. Repeated rows count as duplicates. Rows with a null id are
    linked as usual, but a component's id is null only if all its members' ids are. Empty input gives empty output.
    """
    if not 0 < threshold < 1 or tile_rows is not None and tile_rows < 1:
        raise ValueError(
            "threshold must lie between 0 and 1, and tile_rows be positive"
        )
    rows = embeddings.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector")
    )
    valid_rows = rows.filter(_is_valid_vector()).withColumns(digest("vector"))
    deduplicated = stored(
        valid_rows.groupBy("high", "low")
        .agg(
            F.first("vector").alias("vector"),
            F.min("vec_id").alias("id"),
            F.count("*").alias("count"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    vectors = deduplicated.select("node", "count", "vector")
    axes = principal_axes(vectors)
    compare = partial(_compare_tiles, axes=axes, threshold=threshold)
    tile_pairs = _tile_pairs(
        vectors, axes, threshold, tile_rows or _max_tile_rows(vectors, len(axes))
    )
    edges = stored(map_shards(tile_pairs, compare, "node long, root long, links long"))

    components = connected_components(edges.selectExpr("node AS a", "root AS b"))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    groups = stored(
        with_group_id(deduplicated.drop("vector"), components).join(
            degrees, "node", "left"
        )
    )
    valid_results = skew_join(
        valid_rows.drop("vector"), groups, ["high", "low"]
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + count - 1 AS n_links",
        "group_id AS component_id",
    )
    invalid_results = rows.filter(~_is_valid_vector()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return valid_results.union(invalid_results).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix, as columns by descending eigenvalue.

    The moments are not centred, so rotating the vectors onto these axes preserves cosine similarity.
    """
    num_dims = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    if num_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"a vector has {num_dims} components; at most {MAX_DIMENSIONS} are supported"
        )

    def sum_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((num_dims, num_dims))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["vector"], num_dims))
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.flatnonzero(moments), "moment": moments[moments != 0]}
        )

    partial_sums = map_batches(
        vectors.select("vector"), sum_moments, "cell long, moment double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros((num_dims, num_dims))
    moments.flat[totals["cell"].to_numpy()] = totals["moment"].to_numpy()
    return np.ascontiguousarray(np.linalg.eigh(moments)[1][:, ::-1])


def _is_valid_vector() -> Column:
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists("vector", lambda value: value != 0), F.lit(False)
    )


def _max_tile_rows(vectors: DataFrame, num_dims: int) -> int:
    """Return the largest tile row count that fits in ``TILE_BYTES`` and leaves about four tile pairs per core."""
    min_tiles = math.isqrt(8 * vectors.sparkSession.sparkContext.defaultParallelism)
    return min(TILE_BYTES // (8 * num_dims + 32), vectors.count() // min_tiles + 1)


def _tile_pairs(
    vectors: DataFrame, axes: np.ndarray, threshold: float, tile_rows: int
) -> DataFrame:
    """Assign each vector a ``tile`` and replicate it to every tile pair (``shard``) that includes that tile."""

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "lead",
                pa.array(
                    _l2_normalize(_to_scaled_matrix(batch["vector"], len(axes)))
                    @ axes[:, 0]
                ),
            )

    projected = map_batches(
        vectors, project, "node long, count long, vector array<double>, lead double"
    )
    ranked = running_totals(
        projected.withColumn("rows", F.lit(1)), [], ["lead", "node"], ["rows"]
    )
    tiled = ranked.selectExpr(
        *vectors.columns, "lead", f"rows_before DIV {tile_rows:d} AS tile"
    )
    tile_ranges = (
        tiled.groupBy("tile")
        .agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
        .toArrow()
        .sort_by("tile")
    )

    # Upper bound on the distance between linked unit vectors along any axis.
    max_distance = math.sqrt(2 - 2 * threshold) + BOUND_SLACK
    tile_ids = np.arange(tile_ranges.num_rows)
    last_tile = (
        np.searchsorted(
            tile_ranges["low"].to_numpy(),
            tile_ranges["high"].to_numpy() + max_distance,
            side="right",
        )
        - 1
    )
    candidate_tiles = pa.table(
        {
            "tile": tile_ids,
            "first": np.searchsorted(last_tile, tile_ids),
            "last": last_tile,
        }
    )
    return (
        lookup_join(
            tiled,
            vectors.sparkSession.createDataFrame(candidate_tiles),
            ["tile"],
            "inner",
        )
        .select(
            *vectors.columns,
            "tile",
            F.explode(F.sequence("first", "last")).alias("other"),
        )
        .withColumn(
            "shard",
            F.least("tile", "other") * tile_ranges.num_rows
            + F.greatest("tile", "other"),
        )
    )


def _compare_tiles(pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return the matching row count (``links``) and component ``root`` of each linked vector in a tile pair."""
    pair = pair.sort_by("tile")
    tile_ids, row_counts, nodes = (
        pair[name].to_numpy() for name in ("tile", "count", "node")
    )
    vectors = _to_scaled_matrix(pair["vector"].combine_chunks(), len(axes))
    norms = np.linalg.norm(vectors, axis=1)
    stages = _split_into_stages((vectors / norms[:, None]) @ axes)
    link_counts = np.zeros(len(tile_ids), np.int64)
    roots = np.arange(len(tile_ids))
    for left_block, right_block in _panels(
        np.count_nonzero(tile_ids == tile_ids[0]), len(tile_ids)
    ):
        left, right = _prune_by_upper_bound(
            stages, left_block, right_block, threshold - BOUND_SLACK
        )
        similarities = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        )
        is_link = (similarities >= threshold) & (left[:, None] < right)
        link_counts[left] += is_link @ row_counts[right]
        link_counts[right] += row_counts[left] @ is_link
        rows, columns = np.nonzero(is_link)
        roots = _union_roots(roots, left[rows], right[columns])
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _panels(
    first_tile_rows: int, num_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of row indices that pair the first tile with the second, or with itself if there is only one."""
    for left_start in range(0, first_tile_rows, STRIP_ROWS):
        left_block = np.arange(
            left_start, min(left_start + STRIP_ROWS, first_tile_rows)
        )
        for right_start in range(
            first_tile_rows if first_tile_rows < num_rows else left_start,
            num_rows,
            PANEL_ROWS,
        ):
            yield left_block, np.arange(
                right_start, min(right_start + PANEL_ROWS, num_rows)
            )


def _split_into_stages(rotated: np.ndarray) -> list[np.ndarray]:
    """Split the dimensions into ``NUM_STAGES`` blocks, each with the norm of later dimensions as its last column."""
    boundaries = np.linspace(0, rotated.shape[1], NUM_STAGES + 1).astype(int)
    return [
        np.column_stack(
            [rotated[:, start:end], np.linalg.norm(rotated[:, end:], axis=1)]
        ).astype(np.float32)
        for start, end in pairwise(boundaries)
    ]


def _prune_by_upper_bound(
    stages: list[np.ndarray], left: np.ndarray, right: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Filter both sides, stage by stage, to rows in a pair whose cosine upper bound is at least ``min_similarity``."""
    partial_dot = np.float32(0)
    for stage in stages:
        bounds = stage[left] @ stage[right].T
        bounds += partial_dot
        is_candidate = bounds >= min_similarity
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        left, right = left[rows], right[columns]
        if not len(left):
            break
        partial_dot = bounds[np.ix_(rows, columns)] - np.outer(
            stage[left, -1], stage[right, -1]
        )
    return left, right


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply union-find to the (``left``, ``right``) edges and return the smallest index in each row's component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _to_scaled_matrix(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    """Stack vectors as rows, each scaled losslessly by a power of two to avoid overflow or underflow when squared."""
    matrix = np.zeros((len(vectors), num_dims))
    matrix[np.arange(num_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
