"""Carrier analysis: volume, timeliness and returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.facts import SHIPMENTS
from tillhouse.functions.dates import to_day, month_of
from tillhouse.functions.money import safe_divide, sum_or_zero
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.ranking import cumulative_histogram, quantile


def monthly_volume(shipments: DataFrame) -> DataFrame:
    """Return shipment and order counts, weekend volume and share of shipments by month and carrier."""
    month_total = F.sum("shipments").over(Window.partitionBy("month_start"))
    return (
        shipments.groupBy(
            month_of("order_dt").alias("month_start"), "carrier", "carrier_group"
        )
        .agg(
            F.count("*").alias("shipments"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("is_weekend").alias("weekend_shipments"),
        )
        .withColumn("weekend_share", safe_divide("weekend_shipments", "shipments"))
        .withColumn("month_share", safe_divide("shipments", month_total))
    )


def sla_compliance(
    shipments: DataFrame, scans: DataFrame, sla_terms: DataFrame
) -> DataFrame:
    """Measure each carrier's monthly compliance with its delivery SLA (``agreed_days``).

    A shipment is delivered at its earliest scan, and is then ``on_time`` or ``late``. Without a scan it is
    ``pending`` or ``overdue`` as of the latest scan ingestion date. Without an order date or SLA terms it is
    ``unrated``. Shipments are pre-aggregated by day before joining the SLA terms to avoid skew from large carriers.
    """
    deliveries = scans.groupBy(*SHIPMENTS.key).agg(
        F.min(to_day("delivered_at")).alias("delivered_on")
    )
    as_of_date = F.lit(scans.agg(F.max(to_day("ingested_at"))).first()[0]).cast("date")
    daily_counts = (
        shipments.join(deliveries, list(SHIPMENTS.key), "left")
        .groupBy("order_dt", "carrier", "carrier_group", "delivered_on")
        .agg(F.count("*").alias("shipments"))
    )
    days = F.datediff(F.coalesce("delivered_on", as_of_date, "order_dt"), "order_dt")
    is_delivered = all_not_null("delivered_on")
    exceeds_sla = days > F.col("agreed_days")
    outcomes = {
        "on_time": ~exceeds_sla & is_delivered,
        "late": exceeds_sla & is_delivered,
        "overdue": exceeds_sla & ~is_delivered,
        "pending": ~exceeds_sla & ~is_delivered,
        "unrated": exceeds_sla.isNull(),
    }
    transit_days = F.when(is_delivered, days)
    return (
        daily_counts.join(sla_terms.select("carrier", "agreed_days"), "carrier", "left")
        .groupBy(
            month_of("order_dt").alias("month_start"),
            "carrier",
            "carrier_group",
            "agreed_days",
        )
        .agg(
            F.sum("shipments").alias("shipments"),
            *(
                _count_shipments_where(condition).alias(name)
                for name, condition in outcomes.items()
            ),
            safe_divide(
                *map(
                    _count_shipments_where,
                    (outcomes["on_time"], outcomes["on_time"] | exceeds_sla),
                )
            ).alias("on_time_rate"),
            safe_divide(
                F.sum(transit_days * F.col("shipments")),
                _count_shipments_where(transit_days.isNotNull()),
            ).alias("mean_days"),
        )
    )


def reporting_lag(bronze_shipments: DataFrame) -> DataFrame:
    """Compute quantiles of the days from order date to a shipment's first ingestion, by month and carrier.

    Shipments with no order date, or ingested before it, are excluded from ``measured`` and the quantiles.
    """
    group_cols = ["month_start", "carrier", "carrier_group"]
    first_ingested = bronze_shipments.groupBy(*SHIPMENTS.key).agg(
        F.min(to_day("ingested_at")).alias("reported_on")
    )
    lag_days = F.datediff("reported_on", "order_dt")
    histogram = (
        SHIPMENTS.to_fact(bronze_shipments)
        .join(first_ingested, list(SHIPMENTS.key))
        .withColumns(
            {
                "month_start": month_of("order_dt"),
                "days": F.when(lag_days >= 0, lag_days),
            }
        )
        .groupBy(*group_cols, "days")
        .agg(F.count("*").alias("shipments"))
    )
    return (
        cumulative_histogram(histogram, group_cols, "days", "shipments")
        .groupBy(*group_cols)
        .agg(
            F.sum("shipments").alias("shipments"),
            _count_shipments_where(all_not_null("days")).alias("measured"),
            quantile("days", "0.5").alias("p50_days"),
            quantile("days", "0.95").alias("p95_days"),
        )
    )


def _count_shipments_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("shipments")))


def return_rates(shipments: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each carrier's split and returned order counts, return rate and most frequent return reason."""
    carrier_cols = ["carrier", "carrier_group"]
    orders = shipments.groupBy("order_id", *carrier_cols).agg(
        F.count("*").alias("parcels")
    )
    orders = orders.withColumn(
        "is_split", F.sum("parcels").over(Window.partitionBy("order_id")) > 1
    )
    # Each returned order gets one row per reason, plus exactly one null-reason row used to count the order once.
    reasons = (
        returns.select(
            "order_id",
            F.explode(F.array_distinct(F.array("reason", F.lit(None)))).alias("reason"),
        )
        .groupBy("order_id", "reason")
        .agg(F.count("*").alias("returns"))
    )
    counts = {
        "order_count": F.count("*"),
        "split_orders": F.count_if("is_split"),
        "returned_orders": F.count("returns"),
    }
    by_reason = (
        orders.join(reasons, "order_id", "left")
        .groupBy(*carrier_cols, "reason")
        .agg(
            F.sum("returns").alias("returns"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    order_counts = (
        F.sum(F.when(~all_not_null("reason"), F.col(name))).alias(name)
        for name in counts
    )
    top_reason = F.min(
        F.when(all_not_null("reason"), F.struct(-F.col("returns"), "reason"))
    )["reason"]
    return (
        by_reason.groupBy(*carrier_cols)
        .agg(*order_counts, top_reason.alias("top_reason"))
        .select(
            *carrier_cols,
            *counts,
            safe_divide("returned_orders", "order_count").alias("return_rate"),
            "top_reason",
        )
    )
