"""Ranks, running totals and exact quantiles for groups too large for one window partition."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.storage import materialize


def running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_before`` (exclusive running sum) and ``<measure>_total`` per group for each of ``measures``.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned, each partition is summed
    independently, and only the partition totals are accumulated across the group. ``order`` must have no ties.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    partition_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_totals = partitioned.groupBy(*group_cols, "_slice").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = partition_totals.select(
        *group_cols,
        "_slice",
        *(
            (F.sum(name).over(group_window.orderBy("_slice")) - F.col(name)).alias(
                f"{name}_before"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before")
        + F.sum(name).over(partition_window)
        - F.col(name)
        for name in measures
    }
    return (
        join_null_safe(partitioned, offsets, [*group_cols, "_slice"])
        .withColumns(prefix_sums)
        .drop("_slice")
    )


def cumulative_histogram(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add cumulative counts for ``quantile`` and ``median`` to a histogram with one row per group and value.

    Intended for low-cardinality values, such as a number of days. Null values are not counted.
    """
    weight = F.when(F.col(value_col).isNotNull(), F.col(count_col))
    group_window = Window.partitionBy(*group_cols)
    return histogram.withColumns(
        {
            "_reached": F.sum(weight).over(group_window.orderBy(value_col)),
            "_size": F.sum(weight).over(group_window),
        }
    )


def quantile(value_col: str, fraction: str) -> Column:
    """Aggregate a cumulative histogram to the smallest value whose CDF reaches ``fraction``, a decimal string."""
    return F.min(
        F.when(
            F.col("_reached") >= F.col("_size") * F.lit(Decimal(fraction)),
            F.col(value_col),
        )
    )


def median(value_col: str) -> Column:
    """Aggregate a cumulative histogram to its median, averaging the two middle values if the count is even."""
    upper_median = F.min(
        F.when(F.col("_reached") * 2 > F.col("_size"), F.col(value_col))
    )
    return (quantile(value_col, "0.5") + upper_median) / 2
