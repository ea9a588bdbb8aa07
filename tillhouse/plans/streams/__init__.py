"""Queries that run the streaming jobs on an archive in a temporary lakehouse and return the output tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.facts import ORDER_ITEMS, RETURNS, SHIPMENTS
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.lakehouse import Lakehouse
from tillhouse.model import GoldModel
from tillhouse.sources.archive import DELIVERY_SCANS, archive_path, read_archive, replay
from tillhouse.streaming import aggregates, customers, dedup, orders, tracking
from tillhouse.streaming.silver import load_silver


def _load_silver_lines(lake: Lakehouse, data_dir: str, columns: Sequence[str]) -> str:
    """Stream archived order lines into a silver table with the columns a job needs and return the table path."""
    bronze_path = archive_path(data_dir, ORDER_ITEMS.bronze_archive)
    return load_silver(
        lake.spark,
        ORDER_ITEMS,
        bronze_path,
        *lake.output("silver", ORDER_ITEMS.name),
        columns=columns,
    ).path


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze return records, dropping exact duplicates caused by replayed loads."""
    lake = Lakehouse.temporary(spark)
    for bronze_path in replay(
        read_archive(spark, data_dir, RETURNS.bronze_archive),
        lake.path("bronze", RETURNS.name),
    ):
        dedup.drop_replays(spark, bronze_path, *lake.output("silver", "return_records"))
    return lake.read("silver", "return_records")


def stream_dedup_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines, expiring each key's state seven days after it was last seen."""
    bronze_path = archive_path(data_dir, ORDER_ITEMS.bronze_archive)
    output = Lakehouse.temporary(spark).output("silver", "passed_records")
    return dedup.pass_after_horizon(spark, ORDER_ITEMS, bronze_path, *output).read()


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, units and revenue by order hour and currency."""
    lake = Lakehouse.temporary(spark)
    silver_path = _load_silver_lines(
        lake, data_dir, aggregates.HOURLY_REVENUE_INPUT_COLUMNS
    )
    return cast_decimals_to_double(
        aggregates.maintain_hourly_revenue(
            spark, silver_path, *lake.output("live", "hourly_revenue")
        ).read()
    )


def stream_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count and units by category over seven-day sliding windows."""
    lake = Lakehouse.temporary(spark)
    silver_path = _load_silver_lines(
        lake, data_dir, aggregates.CATEGORY_DEMAND_INPUT_COLUMNS
    )
    products = GoldModel.from_archive(spark, data_dir).products
    windowed_demand = aggregates.maintain_category_demand(
        spark, silver_path, products, *lake.output("live", "category_demand")
    )
    return aggregates.category_demand(windowed_demand.read())


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime line count, order count, spend and latest purchase per customer and currency."""
    lake = Lakehouse.temporary(spark)
    silver_path = _load_silver_lines(
        lake, data_dir, customers.CUSTOMER_TOTALS_INPUT_COLUMNS
    )
    totals = customers.maintain_customer_totals(
        spark, silver_path, *lake.output("live", "customer_totals")
    )
    return cast_decimals_to_double(totals.read())


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's orders with a maximum gap of 30 minutes."""
    lake = Lakehouse.temporary(spark)
    silver_path = _load_silver_lines(lake, data_dir, orders.SESSION_INPUT_COLUMNS)
    return orders.maintain_sessions(
        spark, silver_path, *lake.output("live", "order_sessions")
    ).read()


def stream_returns_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to their matching product returns within the return policy window."""
    lake = Lakehouse.temporary(spark)
    silver_path = _load_silver_lines(lake, data_dir, orders.RETURN_MATCH_INPUT_COLUMNS)
    returns_path = archive_path(data_dir, RETURNS.bronze_archive)
    return orders.match_returns(
        spark, silver_path, returns_path, *lake.output("live", "confirmed_returns")
    ).read()


def stream_unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no shipment record seven days after they were first ingested."""
    lines_path, shipments_path = (
        archive_path(data_dir, feed.bronze_archive) for feed in (ORDER_ITEMS, SHIPMENTS)
    )
    output = Lakehouse.temporary(spark).output("live", "unshipped_alerts")
    return orders.alert_unshipped(
        spark, lines_path, shipments_path, *output, complete=True
    ).read()


def shipment_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's carrier, delivery time and status after historical and incremental loads of both feeds."""
    lake = Lakehouse.temporary(spark)
    archive_names = (SHIPMENTS.bronze_archive, DELIVERY_SCANS)
    for source_paths in zip(
        *(
            replay(read_archive(spark, data_dir, name), lake.path("bronze", name))
            for name in archive_names
        )
    ):
        tracking.track_shipments(
            spark, *source_paths, *lake.output("live", "shipment_tracking")
        )
    return lake.read("live", "shipment_tracking").select(*tracking.TRACKING_COLUMNS)
