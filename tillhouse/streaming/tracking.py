"""Maintain one current tracking row per shipment from the shipment record and delivery scan streams.

The streams are unioned rather than joined. Each row keeps the latest record and earliest scan for its key across
batches, so neither stream waits for the other and the target table is the only state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import SHIPMENTS
from tillhouse.facts.feed import ARRIVAL_ORDER
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merge import MergeRule, keep_max_by
from tillhouse.sources.readers import stream_rows
from tillhouse.sources.tables import TransactionId, Table
from tillhouse.streaming.runner import process_available_batches

TRACKING_COLUMNS = (
    *SHIPMENTS.columns,
    "carrier_group",
    "delivered_at",
    "delivery_days",
    "status",
)
_RECORD_COLUMNS = (*ARRIVAL_ORDER, "order_dt", "carrier")


def track_shipments(
    spark: SparkSession,
    bronze_shipments_path: str,
    scans_path: str,
    table_path: str,
    checkpoint: str,
) -> Table:
    """Upsert shipments with new records or scans. The table has the ``TRACKING_COLUMNS`` and arrival-order columns.

    ``status`` is ``unknown_shipment`` if only scans have arrived, ``undelivered`` if no scan has arrived, and
    ``delivered`` otherwise.
    """
    tracking = Table(spark, table_path, SHIPMENTS.key, key_ranges=True)

    def upsert_batch(batch: DataFrame, txn_id: TransactionId) -> None:
        tracking.merge(
            _build_tracking_rows(batch), _build_tracking_merge_rule(), txn_id
        )

    records = SHIPMENTS.accepted(stream_rows(spark, bronze_shipments_path)).select(
        *SHIPMENTS.key, *_RECORD_COLUMNS
    )
    scans = stream_rows(spark, scans_path).select(*SHIPMENTS.key, "delivered_at")
    process_available_batches(
        union_by_name([records, scans.filter(all_not_null(*scans.columns))]),
        checkpoint,
        upsert_batch,
        tracking,
    )
    return tracking


def _build_tracking_rows(batch: DataFrame) -> DataFrame:
    """Build one tracking row per shipment using only the records and scans in this batch."""
    latest_record = F.max(F.struct(*_RECORD_COLUMNS)).alias("record")
    aggregated = batch.groupBy(*SHIPMENTS.key).agg(
        latest_record, F.min("delivered_at").alias("delivered_at")
    )
    status_exprs = _build_delivery_status_exprs("record_id", "order_dt", "delivered_at")
    return (
        SHIPMENTS.enrich(
            SHIPMENTS.clean(
                aggregated.select(*SHIPMENTS.key, "record.*", "delivered_at")
            )
        )
        .withColumn(
            "carrier_group", F.when(all_not_null("record_id"), F.col("carrier_group"))
        )
        .withColumns({name: F.expr(expr) for name, expr in status_exprs.items()})
        .select(*TRACKING_COLUMNS, *ARRIVAL_ORDER)
    )


def _build_tracking_merge_rule() -> MergeRule:
    is_newer = keep_max_by(ARRIVAL_ORDER).update_if
    record_exprs = {
        name: f"if({is_newer}, new.{name}, stored.{name})"
        for name in (*_RECORD_COLUMNS, "carrier_group")
    }
    earliest_delivery = "least(stored.delivered_at, new.delivered_at)"
    return MergeRule(
        update_if=f"{is_newer} OR {earliest_delivery} IS DISTINCT FROM stored.delivered_at",
        assign={
            **record_exprs,
            "delivered_at": earliest_delivery,
            **_build_delivery_status_exprs(
                record_exprs["record_id"], record_exprs["order_dt"], earliest_delivery
            ),
        },
    )


def _build_delivery_status_exprs(
    record_id: str, order_dt: str, delivered_at: str
) -> dict[str, str]:
    """Return SQL expressions for the columns derived from both the shipment record and the delivery scan."""
    status = f"if({record_id} IS NULL, 'unknown_shipment', if({delivered_at} IS NULL, 'undelivered', 'delivered'))"
    return {
        "delivery_days": f"datediff(date({delivered_at}), {order_dt})",
        "status": status,
    }
