"""Change data feed audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, sum_or_zero
from tillhouse.operators.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    has_change_type,
    value_columns,
)
from tillhouse.operators.dedup import all_not_null

_CHANGE_COUNT_COLUMNS = {
    "inserts": INSERT,
    "preimages": PREIMAGE,
    "postimages": POSTIMAGE,
    "deletes": DELETE,
}


def audit_commits(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count each commit's rows by change type, rows with a null key, and keys duplicated within a change type."""

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("rows")))

    key_counts = changes.groupBy(COMMIT_VERSION, CHANGE_TYPE, *key).agg(
        F.count("*").alias("rows"), F.max(COMMIT_TIMESTAMP).alias(COMMIT_TIMESTAMP)
    )
    return key_counts.groupBy(COMMIT_VERSION).agg(
        F.max(COMMIT_TIMESTAMP).alias("committed_at"),
        *(
            count_rows_where(has_change_type(change_type)).alias(name)
            for name, change_type in _CHANGE_COUNT_COLUMNS.items()
        ),
        count_rows_where(~all_not_null(*key)).alias("null_key_rows"),
        F.count_distinct(
            F.when(all_not_null(*key) & (F.col("rows") > 1), F.struct(*key))
        ).alias("repeated_keys"),
    )


def with_table_size(commits: DataFrame) -> DataFrame:
    """Add the table's row count after each audited commit. ``commits`` must have a ``feed`` column."""
    running_window = Window.partitionBy("feed").orderBy(COMMIT_VERSION)
    return commits.withColumn(
        "table_rows", F.sum(F.col("inserts") - F.col("deletes")).over(running_window)
    )


def profile_changed_columns(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count updates and distinct orders for each combination of changed columns.

    Only updates with exactly one preimage and one postimage can be compared.
    """
    value_cols = value_columns(changes, key)

    # A column changed if it is null in exactly one of the two images, or if its min and max differ.
    def has_changed(name: str) -> Column:
        return (F.count(name) == 1) | (F.min(name) != F.max(name))

    updates = (
        changes.filter(has_change_type(PREIMAGE, POSTIMAGE) & all_not_null(*key))
        .groupBy(*key, COMMIT_VERSION)
        .agg(
            ((F.count_if(has_change_type(PREIMAGE)) == 1) & (F.count("*") == 2)).alias(
                "is_pair"
            ),
            F.concat_ws(
                ",", *(F.when(has_changed(name), name) for name in value_cols)
            ).alias("changed_columns"),
        )
        .filter("is_pair")
    )
    patterns = updates.groupBy("changed_columns").agg(
        F.count("*").alias("update_count"),
        F.count_distinct("order_id").alias("order_count"),
    )
    return patterns.withColumn(
        "update_share",
        safe_divide("update_count", F.sum("update_count").over(Window.partitionBy())),
    )
