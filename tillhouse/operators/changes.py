"""Operators for change data feeds: table rows with ``change_type``, ``commit_version`` and ``commit_timestamp``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.dedup import keep_last, all_not_null

CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP = FEED_COLUMNS = (
    "change_type",
    "commit_version",
    "commit_timestamp",
)
INSERT, PREIMAGE, POSTIMAGE, DELETE = CHANGE_TYPES = (
    "insert",
    "update_preimage",
    "update_postimage",
    "delete",
)


def has_change_type(*change_types: str) -> Column:
    return F.expr(f"{CHANGE_TYPE} IN ({', '.join(map(repr, change_types))})")


def value_columns(changes: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the non-key columns in table order, excluding change feed metadata."""
    return [name for name in changes.columns if name not in (*key, *FEED_COLUMNS)]


def get_after_images(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the inserts and update postimages whose key columns are all non-null."""
    return changes.filter(has_change_type(INSERT, POSTIMAGE) & all_not_null(*key))


def get_latest_images(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest after-image per key. Deletes are ignored; ties within a commit go to the greatest values."""
    order = [COMMIT_TIMESTAMP, COMMIT_VERSION, *value_columns(changes, key)]
    return keep_last(get_after_images(changes, key), key, order)


def with_change_sign(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``sign``: +1 for inserts and postimages, -1 for deletes and preimages."""
    valid_changes = changes.filter(has_change_type(*CHANGE_TYPES) & all_not_null(*key))
    return valid_changes.withColumn(
        "sign",
        F.when(has_change_type(INSERT, POSTIMAGE), 1).otherwise(-1).cast("bigint"),
    )


def signed_count(column: str) -> Column:
    """Aggregate signed rows into the net change in the column's non-null count."""
    return F.expr(f"coalesce(sum(if({column} IS NULL, 0, sign)), 0)")


def signed_total(column: str) -> Column:
    """Aggregate signed rows into the net change in the column's sum."""
    return F.expr(f"coalesce(sum(if(sign > 0, {column}, -{column})), 0)")


def net_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collapse the feed to one ``upsert`` or ``delete`` per key. Within a commit, upserts take precedence."""
    value_cols = value_columns(changes, key)
    net_change = (
        F.when(has_change_type(DELETE), "delete")
        .otherwise("upsert")
        .alias("net_change")
    )
    latest_change = F.max(
        F.struct(F.col(COMMIT_VERSION).alias("last_version"), net_change, *value_cols)
    )
    return (
        changes.filter(has_change_type(INSERT, POSTIMAGE, DELETE) & all_not_null(*key))
        .groupBy(*key)
        .agg(latest_change.alias("last"), F.count("*").alias("change_count"))
        .select(
            *key,
            *(f"last.{name}" for name in (*value_cols, "net_change", "last_version")),
            "change_count",
        )
    )


def snapshot_at(changes: DataFrame, key: Sequence[str], version: int) -> DataFrame:
    """Reconstruct the table as of commit ``version``, including the version that last wrote each row."""
    net = net_changes(changes.filter(F.col(COMMIT_VERSION) <= version), key)
    return net.filter(F.col("net_change") == "upsert").drop(
        "net_change", "change_count"
    )


def deleted_keys(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose latest delete comes after every write, with that delete's ``deleted_version``."""

    def latest_version(*change_types: str) -> Column:
        return F.max(F.when(has_change_type(*change_types), F.col(COMMIT_VERSION)))

    return (
        changes.filter(has_change_type(INSERT, POSTIMAGE, DELETE) & all_not_null(*key))
        .groupBy(*key)
        .agg(
            latest_version(DELETE).alias("deleted_version"),
            latest_version(INSERT, POSTIMAGE).alias("written_version"),
        )
        .filter(
            F.coalesce(
                F.col("deleted_version") > F.col("written_version"),
                all_not_null("deleted_version"),
            )
        )
        .drop("written_version")
    )


def value_history(changes: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """Build an SCD Type 2 history of ``column``: the version ranges over which each key's value was unchanged.

    Changes are first reduced to one state per key and commit, so a key's window has at most one row per commit.
    """
    states = (
        changes.filter(has_change_type(INSERT, POSTIMAGE, DELETE) & all_not_null(*key))
        .groupBy(*key, F.col(COMMIT_VERSION).alias("from_version"))
        .agg(
            F.bool_or(~has_change_type(DELETE)).alias("alive"),
            F.max(F.when(~has_change_type(DELETE), F.col(column))).alias(column),
        )
    )
    version_window = Window.partitionBy(*key).orderBy("from_version")
    state = F.struct("alive", column)
    return (
        states.withColumn(
            "starts_span", ~state.eqNullSafe(F.lag(state).over(version_window))
        )
        .filter("starts_span")
        .withColumn("to_version", F.lead("from_version").over(version_window))
        .filter("alive")
        .select(
            *key,
            "from_version",
            "to_version",
            column,
            F.col("to_version").isNull().alias("is_current"),
        )
    )
