"""Approximate dashboard metrics that merge fixed-size sketches to avoid shuffling every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.joins import isin_integers, union_by_name
from tillhouse.reports.columns import currency, with_product
from tillhouse.reports.customers import filter_identified_sales

# HyperLogLog with 2^14 registers: about 16 kB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _build_buyer_sketch() -> Column:
    return F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")


def _estimate_buyers(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def distinct_buyers(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct buyers by category and month. Subtotals merge the sketches without rescanning order lines."""
    month = month_of("transaction_date").alias("month_start")
    sales = filter_identified_sales(lines).select("product_id", "customer_id", month)
    by_category_month = with_product(sales, products, "category_code").groupBy(
        "category_code", "month_start"
    )
    grain = F.lit(["category_month", "category", "month", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        by_category_month.agg(F.count("*").alias("line_count"), _build_buyer_sketch())
        .cube("category_code", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("line_count").alias("line_count"),
            _estimate_buyers(F.col("sketch")).alias("buyers"),
        )
        .select("grain", "category_code", "month_start", "line_count", "buyers")
    )


def daily_buyer_sketches(lines: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog ``sketch`` of buyers per ``sales_date`` for storage."""
    return (
        filter_identified_sales(lines)
        .groupBy(F.col("transaction_date").alias("sales_date"))
        .agg(_build_buyer_sketch())
    )


def active_customers(
    sketches: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over rolling N-day windows ending on each date, using only the daily sketches."""
    exploded = sketches.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1))).alias("age")
    )
    date_spine = sketches.agg(
        F.sequence(F.min("sales_date"), F.max("sales_date")).alias("days")
    ).select(F.explode("days").alias("sales_date"), F.lit(True).alias("in_range"))
    estimates = {
        f"active_{days}_day{'s' if days > 1 else ''}": _estimate_buyers(
            F.when(F.col("age") < days, F.col("sketch"))
        )
        for days in windows
    }
    return (
        union_by_name(
            [
                exploded.withColumn("sales_date", F.date_add("sales_date", "age")),
                date_spine,
            ]
        )
        .groupBy("sales_date")
        .agg(
            F.bool_or("in_range").alias("in_range"),
            *(estimate.alias(name) for name, estimate in estimates.items()),
        )
        .filter("in_range")
        .drop("in_range")
    )


def order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate p50, p90 and p99 of order value by month and currency."""
    orders = (
        lines.filter(all_not_null("transaction_date"))
        .groupBy("transaction_id", currency())
        .agg(
            F.sum("net_amount").cast("double").alias("value"),
            F.min(
                F.when(all_not_null("net_amount"), month_of("transaction_date"))
            ).alias("month_start"),
        )
        .filter(all_not_null("value"))
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "value", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return orders.groupBy("month_start", "currency").agg(
        F.count("*").alias("order_count"),
        F.min("value").alias("min_value"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        F.max("value").alias("max_value"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.004
) -> DataFrame:
    """Find the values in each integer column that account for at least ``min_share`` of its non-null rows.

    A fixed-size frequent-items sketch identifies candidates, and a second pass counts only those. This gives
    exact counts without shuffling every key.
    """

    def count_candidates(column: str) -> DataFrame:
        values = df.filter(all_not_null(column)).select(
            F.col(column).cast("bigint").alias("value")
        )
        candidates = values.stat.freqItems(["value"], min_share / 2).first()[0]
        key_value = F.when(isin_integers("value", candidates), F.col("value")).alias(
            "key_value"
        )
        return values.groupBy(F.lit(column).alias("key_column"), key_value).agg(
            F.count("*").alias("estimated_rows")
        )

    return (
        union_by_name([count_candidates(column) for column in columns])
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy("key_column"))
        )
        .filter(
            all_not_null("key_value")
            & (F.col("estimated_rows") >= F.col("total_rows") * min_share)
        )
    )
