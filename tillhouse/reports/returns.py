"""Return analysis: reasons, days to return and return rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_day, month_of
from tillhouse.functions.money import safe_divide
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import cumulative_histogram, median
from tillhouse.reports.columns import order_id, with_product
from tillhouse.sources.storage import materialize


def summary_by_reason(returns: DataFrame) -> DataFrame:
    """Aggregate return counts, policy compliance, and mean and exact median days to return by month and reason."""
    group_cols = ["month_start", "reason"]
    count_exprs = {
        "return_count": F.count("*"),
        "within_policy": F.sum("is_within_policy"),
        "late_returns": F.sum("is_late_return"),
    }
    histogram = returns.groupBy(
        month_of("return_ts").alias("month_start"), "reason", "return_days"
    ).agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    non_null_count = F.sum(F.when(all_not_null("return_days"), F.col("return_count")))
    return (
        cumulative_histogram(histogram, group_cols, "return_days", "return_count")
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            safe_divide(F.sum("late_returns"), F.sum("return_count")).alias(
                "late_share"
            ),
            safe_divide(
                F.sum(F.col("return_days") * F.col("return_count")), non_null_count
            ).alias("mean_days"),
            median("return_days").alias("median_days"),
        )
    )


def rate_by_month(
    lines: DataFrame, returns: DataFrame, horizon_days: Sequence[int] = (7, 15, 30)
) -> DataFrame:
    """Compute the return rate by order month and count the orders returned within each of ``horizon_days``."""
    orders = lines.groupBy(order_id()).agg(
        F.min("transaction_date").alias("order_date")
    )
    first_returns = returns.groupBy("order_id").agg(
        F.min(to_day("return_ts")).alias("return_date")
    )
    days_to_return = F.datediff("return_date", "order_date")
    return (
        orders.join(first_returns, "order_id", "left")
        .groupBy(month_of("order_date").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            F.count("return_date").alias("returned_orders"),
            safe_divide(F.count("return_date"), F.count("*")).alias("return_rate"),
            *(
                F.count_if(days_to_return <= days).alias(f"within_{days}_days")
                for days in horizon_days
            ),
        )
    )


def returned_purchases(returns: DataFrame) -> DataFrame:
    """Select the distinct returned (order, product) pairs, with ``returned`` set to 1."""
    return (
        returns.filter(all_not_null("product_id"))
        .select("order_id", "product_id", F.lit(1).alias("returned"))
        .distinct()
    )


def rate_by_product(
    lines: DataFrame, returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the return rate of each product and its category, counting a product once per order."""
    purchases = (
        lines.filter(all_not_null("product_id"))
        .select(order_id(), "product_id")
        .distinct()
    )
    counts = (
        purchases.join(returned_purchases(returns), ["order_id", "product_id"], "left")
        .groupBy("product_id")
        .agg(F.count("*").alias("purchases"), F.count("returned").alias("returned"))
    )
    # Wrap the join key in a struct to make it null-safe, so products without a category also get a rate.
    counts = materialize(with_product(counts, products, "category_code")).withColumn(
        "peers", F.struct("category_code")
    )
    category_rate = safe_divide(F.sum("returned"), F.sum("purchases")).alias(
        "category_rate"
    )
    return lookup_join(
        counts, counts.groupBy("peers").agg(category_rate), ["peers"]
    ).select(
        "product_id",
        "category_code",
        "purchases",
        "returned",
        safe_divide("returned", "purchases").alias("return_rate"),
        "category_rate",
    )
