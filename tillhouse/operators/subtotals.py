"""Cube aggregations that avoid replicating every input row once per grouping set."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.dedup import keep_first, all_not_null

SUMMED_OVER = "summed_over"


def partial_cube(
    rows: DataFrame, group_cols: Sequence[str], axes: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``group_cols`` combined with each subset of ``axes``.

    ``summed_over`` is the grouping ID: one bit is set per rolled-up axis, with the last axis in the lowest bit.
    """
    grouping_sets = [
        [*group_cols, *subset]
        for size in range(len(axes) + 1)
        for subset in combinations(axes, size)
    ]
    return rows.groupingSets(grouping_sets, *group_cols, *axes).agg(
        F.grouping_id().cast("int").alias(SUMMED_OVER), *aggregates
    )


def cube_sum(
    rows: DataFrame, group_cols: Sequence[str], axes: Sequence[str], measure: str
) -> DataFrame:
    """Sum ``measure`` over the cube, pre-aggregating to the finest grain before expanding the grouping sets."""
    total = F.sum(measure).alias(measure)
    return partial_cube(
        rows.groupBy(*group_cols, *axes).agg(total), group_cols, axes, total
    )


def cube_distinct(
    rows: DataFrame,
    group_cols: Sequence[str],
    axes: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact distinct count of non-null ``value_col`` values over the cube, as ``output_col``.

    Each value's rows, one per cell, are colocated in one partition and deduplicated there per subtotal, so expanded
    rows are never shuffled. Values in a single cell cannot be double-counted, so they are aggregated before expansion.
    ``rows`` should be stored or materialized, since its partition count determines the number of tasks.
    """
    distinct_rows = (
        rows.filter(all_not_null(value_col))
        .select(*group_cols, *axes, value_col)
        .distinct()
    )
    # Spark would size these partitions by their input, ignoring the grouping set expansion.
    num_partitions = max(rows.rdd.getNumPartitions(), 1) * 2 ** len(axes)
    in_multiple_cells = (
        F.count("*").over(Window.partitionBy(value_col, *group_cols)) > 1
    )
    partitioned = distinct_rows.repartition(
        num_partitions, value_col, *group_cols
    ).withColumns({"_spread": in_multiple_cells, SUMMED_OVER: F.lit(0)})
    cell_key = [*group_cols, *axes, SUMMED_OVER]
    expanded = _expand_grouping_sets(partitioned, axes, F.col("_spread"))
    # One sort uses less memory than the two hash tables that ``distinct`` builds.
    counts = (
        keep_first(expanded, [value_col, *cell_key], [SUMMED_OVER])
        .groupBy(*cell_key, "_spread")
        .count()
    )
    return (
        _expand_grouping_sets(counts, axes, ~F.col("_spread"))
        .groupBy(*cell_key)
        .agg(F.sum("count").alias(output_col))
    )


def _expand_grouping_sets(
    rows: DataFrame, axes: Sequence[str], condition: Column
) -> DataFrame:
    """Replicate rows that match ``condition`` for every subset of ``axes``, leaving other rows unchanged.

    Unlike native grouping sets, this preserves Spark's knowledge of the input partitioning.
    """
    grouping_ids = F.when(condition, F.lit(list(range(2 ** len(axes))))).otherwise(
        F.array(SUMMED_OVER)
    )
    masked_axes = {
        axis: F.when(F.getbit(SUMMED_OVER, F.lit(bit)) == 0, F.col(axis))
        for bit, axis in enumerate(axes[::-1])
    }
    return rows.withColumn(SUMMED_OVER, F.explode(grouping_ids)).withColumns(
        masked_axes
    )
