"""Streaming deduplication of replayed and redelivered records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import Feed
from tillhouse.facts.feed import ARRIVAL_ORDER
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merge import INSERT_ONLY
from tillhouse.operators.sessions import find_events_after_gap
from tillhouse.sources.readers import stream_rows
from tillhouse.sources.tables import TransactionId, Table
from tillhouse.streaming.runner import process_available_batches

DEDUP_WINDOW = timedelta(days=7)


def drop_replays(
    spark: SparkSession, bronze_path: str, table_path: str, checkpoint: str
) -> Table:
    """Append each new bronze record exactly once, regardless of replays or late arrival.

    Records are deduplicated against the target table, so there is no watermark that could drop late data.
    Record IDs increase over time, and each batch scans only its own ID range.
    """
    target = Table(spark, table_path, ["record_id"], change_feed=True)

    def insert_new_records(batch: DataFrame, txn_id: TransactionId) -> None:
        target.merge(
            keep_first(batch, target.key, ["ingested_at"]), INSERT_ONLY, txn_id
        )

    process_available_batches(
        stream_rows(spark, bronze_path), checkpoint, insert_new_records, target
    )
    return target


def pass_after_horizon(
    spark: SparkSession,
    feed: Feed,
    bronze_path: str,
    table_path: str,
    checkpoint: str,
    horizon: timedelta = DEDUP_WINDOW,
) -> Table:
    """Append records whose key was not seen in the preceding deduplication window, ``horizon``.

    Every record, including a dropped duplicate, resets its key's window. ``dropDuplicatesWithinWatermark`` does
    not, and its output depends on batch boundaries. A separate state table holds only the keys seen in the latest
    window, which bounds it to one week of traffic by default. Batches must be processed in arrival order.
    """
    target = Table(spark, table_path, change_feed=True)
    state_table = Table(spark, f"{table_path}/recent_keys")

    def deduplicate(batch: DataFrame, txn_id: TransactionId) -> None:
        # State rows have a null record_id, so they sort first on timestamp ties and are never emitted.
        events = (
            union_by_name([batch, state_table.read()])
            if state_table.exists()
            else batch
        )
        deduplicated = find_events_after_gap(
            events, feed.key, ARRIVAL_ORDER, horizon
        ).filter(F.col("record_id").isNotNull())
        target.append(
            deduplicated.select("record_id", *feed.key, "ingested_at"), txn_id
        )

        max_ingested_at = events.agg(F.max("ingested_at")).scalar()
        recent_events = events.filter(
            F.col("ingested_at") >= max_ingested_at - F.lit(horizon)
        )
        state_table.overwrite(
            recent_events.groupBy(*feed.key).agg(
                F.max("ingested_at").alias("ingested_at")
            ),
            txn_id,
        )

    process_available_batches(
        feed.accepted(stream_rows(spark, bronze_path)).select(
            *feed.key, *ARRIVAL_ORDER
        ),
        checkpoint,
        deduplicate,
        target,
    )
    return target
