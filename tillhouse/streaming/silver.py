"""Bronze to silver: one cleaned row per business key, with a change feed for downstream jobs.

Rows are deduplicated against the stored table, which avoids unbounded streaming state. Each row keeps its
arrival-order columns, so the result does not depend on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dimensions import Dimension
from tillhouse.facts import Feed
from tillhouse.facts.feed import ARRIVAL_ORDER
from tillhouse.functions.dates import utc_now
from tillhouse.operators.joins import compute_key_bounds
from tillhouse.operators.merge import keep_max_by, keep_min_by, update_if_changed
from tillhouse.sources.readers import stream_rows
from tillhouse.sources.tables import TransactionId, Table
from tillhouse.streaming.runner import BatchHandler, process_available_batches


def silver_table(spark: SparkSession, feed: Feed, path: str) -> Table:
    return Table(spark, path, feed.key, feed.silver_month, change_feed=True)


def load_silver(
    spark: SparkSession,
    feed: Feed,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    *,
    audits: Sequence[BatchHandler] = (),
    columns: Sequence[str] | None = None,
    max_bytes: int | None = None,
) -> Table:
    """Merge a feed's new bronze rows into silver, running ``audits`` on each bronze batch after its merge.

    By default, silver keeps every bronze column, including the source file and rescued data, and adds the processing
    time. For a single-consumer table, pass ``columns`` to keep only those plus the key and ordering columns.
    """
    silver = silver_table(spark, feed, silver_path)
    bronze = stream_rows(spark, bronze_path, max_bytes)
    if columns is not None:
        bronze = bronze.selectExpr(
            *dict.fromkeys([*feed.key, *columns, *feed.sequence(bronze)])
        )

    def process_batch(batch: DataFrame, txn_id: TransactionId) -> None:
        merge_into_silver(feed, batch, silver, txn_id)
        for audit in audits:
            audit(batch, txn_id)

    process_available_batches(bronze, checkpoint, process_batch, silver)
    return silver


def merge_into_silver(
    feed: Feed, bronze: DataFrame, silver: Table, txn_id: TransactionId | None = None
) -> None:
    """Deduplicate and clean a batch of bronze rows, then merge it into silver in a single commit."""
    if silver.head().includes(txn_id):
        return
    order_by = feed.sequence(bronze)
    if feed.repeat_columns:
        deduplicated = feed.choose(_get_candidate_history(feed, bronze, silver, txn_id))
        merge_rule = update_if_changed(order_by)
    else:
        deduplicated = feed.survivors(bronze)
        merge_rule = keep_min_by(order_by) if feed.first_wins else keep_max_by(order_by)
    silver.merge(
        feed.clean(deduplicated).withColumn("processed_at", utc_now()),
        merge_rule,
        txn_id,
    )


def _get_candidate_history(
    feed: Feed, bronze: DataFrame, silver: Table, txn_id: TransactionId | None
) -> DataFrame:
    """Record this batch's candidate versions and return the full version history for its keys.

    Silver holds only the current version of each key and cannot detect a redelivery of an overwritten one, so
    the first delivery of every version is kept in a side table.
    """
    key_columns = list(feed.key)
    versions = Table(
        silver.spark,
        f"{silver.path}/versions_seen",
        [*key_columns, *feed.repeat_columns],
    )
    versions.merge(feed.candidates(bronze), keep_min_by(feed.sequence(bronze)), txn_id)
    if not silver.exists():
        return versions.read()
    batch_keys = feed.accepted(bronze).select(*key_columns)
    return (
        versions.read()
        .filter(compute_key_bounds(batch_keys, key_columns).contains)
        .join(batch_keys.distinct(), key_columns, "left_semi")
    )


def load_dimension(
    spark: SparkSession,
    master: Dimension,
    records_path: str,
    path: str,
    checkpoint: str,
) -> Table:
    """Upsert new master records into the dimension table at ``path``. A later arrival replaces the whole row."""
    table = Table(spark, path, master.key, key_ranges=master.grows)

    def upsert_batch(records: DataFrame, txn_id: TransactionId) -> None:
        table.merge(master.latest(records), keep_max_by(ARRIVAL_ORDER), txn_id)

    process_available_batches(
        stream_rows(spark, records_path), checkpoint, upsert_batch, table
    )
    return table
