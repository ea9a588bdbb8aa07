"""Incremental silver-to-gold loads and other change feed consumers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import Feed
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.changes import (
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    net_changes,
    get_after_images,
    get_latest_images,
    value_columns,
)
from tillhouse.operators.merge import MergeRule, increment_assignments, struct_sql
from tillhouse.sources import storage
from tillhouse.sources.readers import read_changes, stream_changes
from tillhouse.sources.tables import TransactionId, Table
from tillhouse.streaming.runner import process_available_batches

# Gold commit metadata keys: the silver version a completed backfill covers, and the latest applied commit timestamp.
BASELINE_VERSION = "baseline_version"
_APPLIED_UNTIL = "applied_until"


def gold_table(spark: SparkSession, feed: Feed, path: str) -> Table:
    return Table(spark, path, feed.gold_key, feed.gold_month, change_feed=True)


def load_gold(
    spark: SparkSession,
    feed: Feed,
    changes_path: str,
    gold_path: str,
    checkpoint: str,
    max_bytes: int | None = None,
) -> Table:
    """Merge new inserts and updates from a silver table or an exported change feed into the gold fact table.

    Deletes are not applied; see ``jobs.repairs.purge_deleted``. Gold rows have no commit columns. Instead, the
    table stores the latest applied commit timestamp as a high-water mark. A batch starting at or before it (a replay
    or the rest of a split commit) re-reads the overlapping changes, so stale values cannot overwrite newer ones.
    The feed is read from its first version, or from where a backfill left off.
    """
    silver = Table(spark, changes_path)
    gold = gold_table(spark, feed, gold_path)
    is_table_source = silver.exists()
    baseline_version = gold.head().marks.get(BASELINE_VERSION)

    def upsert_batch(changes: DataFrame, txn_id: TransactionId) -> None:
        if is_table_source and (
            commit_ts := _get_single_unread_commit_timestamp(
                silver, checkpoint, baseline_version
            )
        ):
            min_ts = max_ts = commit_ts
        else:
            min_ts, max_ts = changes.agg(
                F.min(COMMIT_TIMESTAMP), F.max(COMMIT_TIMESTAMP)
            ).first()
        high_water_mark = gold.head().marks.get(_APPLIED_UNTIL)
        if (
            min_ts
            and high_water_mark
            and min_ts <= datetime.fromisoformat(high_water_mark)
        ):
            max_ts = max(max_ts, datetime.fromisoformat(high_water_mark))
            overlap_filter = F.col(COMMIT_TIMESTAMP).between(
                timestamp_literal(min_ts), timestamp_literal(max_ts)
            )
            latest_images = get_latest_images(
                read_changes(spark, changes_path).filter(overlap_filter), feed.key
            )
            latest_images = latest_images.join(
                changes.select(*feed.key).distinct(), list(feed.key), "left_semi"
            )
        elif is_table_source and min_ts == max_ts:
            # A single commit to a keyed table changes each key at most once, so a typical daily batch needs no shuffle.
            latest_images = get_after_images(changes, feed.key)
        else:
            latest_images = get_latest_images(changes, feed.key)
        gold.merge(
            feed.to_gold(latest_images),
            step=txn_id,
            marks={_APPLIED_UNTIL: str(max_ts)} if max_ts else {},
        )

    # Resolve the marker before the stream lists its files, since the stream may miss commits made while it runs.
    marker_path = (
        _get_progress_marker_path(silver, checkpoint, silver.head().version)
        if is_table_source
        else None
    )
    after_images = stream_changes(spark, changes_path, [INSERT, POSTIMAGE], max_bytes)
    process_available_batches(
        (
            after_images
            if baseline_version is None
            else after_images.filter(F.col(COMMIT_VERSION) > baseline_version)
        ),
        checkpoint,
        upsert_batch,
        gold,
    )
    if marker_path:
        storage.make_folder(spark, marker_path)
    return gold


def _get_progress_marker_path(silver: Table, checkpoint: str, version: int) -> str:
    """Return the path of the marker folder recording that a stream has read the feed up to and including ``version``.

    The path uses the commit timestamp because a rebuilt table reuses version numbers.
    """
    return f"{checkpoint}/read_until/{silver.commit_time(version):%Y%m%dT%H%M%S.%f}"


def _get_single_unread_commit_timestamp(
    silver: Table, checkpoint: str, baseline_version: int | None
) -> datetime | None:
    """Return the latest silver commit's timestamp if all earlier commits were read and no backfill covers it.

    Computing it from the batch would scan every column, since Spark does not prune columns inside a micro-batch.
    """
    version = silver.head().version
    is_caught_up = version == 0 or storage.is_folder(
        silver.spark, _get_progress_marker_path(silver, checkpoint, version - 1)
    )
    return (
        silver.commit_time(version)
        if is_caught_up and (baseline_version is None or version > baseline_version)
        else None
    )


def collect_net_changes(
    spark: SparkSession,
    feed: Feed,
    changes_path: str,
    table_path: str,
    checkpoint: str,
    start_version: int = 0,
) -> Table:
    """Maintain one net change per key from ``start_version`` onward, for consumers that skip intermediate states."""
    table = Table(spark, table_path, feed.key, key_ranges=True)
    changes = stream_changes(spark, changes_path, [INSERT, POSTIMAGE, DELETE])
    state_columns = ["last_version", "net_change", *value_columns(changes, feed.key)]
    is_newer = (
        f"{struct_sql('new', state_columns)} > {struct_sql('stored', state_columns)}"
    )
    state_assignments = {
        name: f"if({is_newer}, new.`{name}`, stored.`{name}`)" for name in state_columns
    }
    rule = MergeRule(
        assign={**state_assignments, **increment_assignments(["change_count"])}
    )

    def merge_batch(batch: DataFrame, txn_id: TransactionId) -> None:
        table.merge(net_changes(batch, feed.key), rule, txn_id)

    process_available_batches(
        changes.filter(F.col(COMMIT_VERSION) >= start_version),
        checkpoint,
        merge_batch,
        table,
    )
    return table
