"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import (
    components_by_node,
    sort_rows,
    smallest_id,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_sorted, run_sql
from tillhouse.llm import queries, statements
from tillhouse.llm.embedding_dedup import (
    PANEL_ROWS,
    group_similar_vectors,
    principal_axes,
)


def make_embeddings(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force(
    ids: Sequence[int], vectors: np.ndarray, threshold: float
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= threshold
    groups = components_by_node(range(len(ids)), np.argwhere(is_similar).tolist())
    min_ids = {
        group: smallest_id(ids[member] for member in group)
        for group in set(groups.values())
    }
    return sort_rows(
        (
            vec_id,
            is_similar[i].sum() - 1,
            min_ids[groups[i]],
            vec_id == min_ids[groups[i]],
        )
        for i, vec_id in enumerate(ids)
    )


@pytest.mark.parametrize("width", [3, 48])
def test_tiling_finds_all_pairs_in_clusters_chains_and_duplicates(
    spark, without_broadcasts, width
):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(25, width)) * np.geomspace(3, 0.3, width)
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    near_threshold = (
        centres.repeat(16, axis=0) + rng.normal(size=(400, width)) * 0.23 / width**0.5
    )
    chain = np.linspace(centres[0], centres[1], 30)
    vectors = np.concatenate([near_threshold, chain, centres[2:3].repeat(200, axis=0)])
    ids = rng.permutation(len(vectors)).tolist()
    groups_df = group_similar_vectors(
        make_embeddings(spark, list(zip(ids, vectors.tolist()))), tile_rows=50
    )

    assert collect_sorted(groups_df) == brute_force(ids, vectors, 0.95)


def test_multi_panel_tile_finds_all_pairs(spark):
    vectors = np.random.default_rng(0).normal(size=(PANEL_ROWS + 900, 8))
    groups_df = group_similar_vectors(
        make_embeddings(spark, list(enumerate(vectors.tolist()))),
        tile_rows=PANEL_ROWS + 500,
    )
    assert collect_sorted(groups_df) == brute_force(range(len(vectors)), vectors, 0.95)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [3.0, None],
        [math.nan, 4.0],
        [math.inf, 4.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, start=100),
        (1, [3.0, 4.0, 0.0]),
        (2, [0.0, 2.0**-900]),
        (2, [0.0, 2.0**-900]),
        (None, [0.0, 2.0**900, 0.0]),
        (3, [-3.0, -4.0, 0.0]),
        (None, [0.0, 0.0, 1.0]),
    ]
    groups_df = group_similar_vectors(
        with_conflicting_columns(make_embeddings(spark, rows)), threshold=0.8
    )

    assert collect_sorted(groups_df) == [
        (None, 0, None, True),
        (None, 3, 1, False),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (3, 0, 3, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 112)),
    ]


def test_first_principal_axis_is_dominant_direction(spark):
    embeddings_df = make_embeddings(
        spark, [(1, [1.0, 1.0, 0.1]), (2, [-2.0, -2.0, 0.2]), (3, [0.0, 0.0, 1.0])]
    )
    axes = principal_axes(embeddings_df.withColumnRenamed("embedding", "vector"))

    assert np.abs(axes[:, 0]) == pytest.approx([0.5**0.5, 0.5**0.5, 0])
    assert axes.T @ axes == pytest.approx(np.eye(3))


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(make_embeddings(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, large_archive):
    expected = run_sql(large_archive, statements.COSINE_GROUPS_SQL)
    assert_same_table(queries.embedding_dedup(spark, large_archive), expected)
