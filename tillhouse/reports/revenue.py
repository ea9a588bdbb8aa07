"""Revenue by channel, product hierarchy, country, coupon and time. Sums ignore nulls; null keys form their own group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of, quarter_start
from tillhouse.functions.money import safe_divide, sum_or_zero
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.periods import fill_periods
from tillhouse.operators.subtotals import SUMMED_OVER, cube_distinct, cube_sum
from tillhouse.reports.columns import (
    currency,
    order_count,
    order_id,
    with_brand_name,
    with_category_name,
    with_country,
    with_product,
)
from tillhouse.sources.storage import materialize

_AMOUNTS = {
    "gross_amount": "gross_amount",
    "discount_amount": "total_discount_amount",
    "net_amount": "net_amount",
}
_BASELINE_WEEKS = 7


def _amount_sums() -> list[Column]:
    return [F.sum(column).alias(name) for name, column in _AMOUNTS.items()]


def by_channel(lines: DataFrame) -> DataFrame:
    """Aggregate lines, orders, units, amounts and average order value by month, currency and channel."""
    return (
        lines.groupBy(
            month_of("transaction_date").alias("month_start"), currency(), "channel"
        )
        .agg(
            F.count("*").alias("line_count"),
            order_count(),
            F.sum("quantity").alias("units"),
            *_amount_sums(),
        )
        .withColumn("average_order_value", safe_divide("net_amount", "order_count"))
    )


def by_category_and_brand(
    lines: DataFrame, products: DataFrame, categories: DataFrame, brands: DataFrame
) -> DataFrame:
    """Aggregate orders, units and revenue by category and brand, with category subtotals and currency totals."""
    rollup_cols = ["currency", "category_code", "brand_code"]
    sales = lines.select(
        currency(), "product_id", "transaction_id", "quantity", "net_amount"
    )
    grain = F.when(F.grouping("category_code") == 1, "total").when(
        F.grouping("brand_code") == 1, "category"
    )
    totals = (
        with_product(sales, products, "category_code", "brand_code")
        .groupingSets([rollup_cols, rollup_cols[:2], rollup_cols[:1]], *rollup_cols)
        .agg(
            grain.otherwise("brand").alias("grain"),
            order_count(),
            F.sum("quantity").alias("units"),
            F.sum("net_amount").alias("net_amount"),
        )
    )
    enriched = with_brand_name(with_category_name(totals, categories), brands)
    return enriched.select(
        "grain",
        *rollup_cols,
        "category_name",
        "brand_name",
        "order_count",
        "units",
        "net_amount",
    )


def dashboard_cube(
    lines: DataFrame, customers: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Build a per-currency cube of revenue and exact order and customer counts over country, quarter and channel.

    ``summed_over`` is a bitmask of the rolled-up dimensions: 4 for country, 2 for quarter and 1 for channel.
    ``key_source`` is the stored table backing ``lines``, used to detect skewed customer keys.
    """
    group_cols = ["currency"]
    cube_cols = ["country", "quarter_start", "channel"]
    quarter = quarter_start("transaction_date").alias("quarter_start")
    by_order = lines.groupBy(
        currency(), quarter, "channel", "customer_id", "transaction_id"
    )
    orders = materialize(
        with_country(
            by_order.agg(F.sum("net_amount").alias("net_amount")), customers, key_source
        )
    )
    measures = {
        "order_count": cube_distinct(
            orders, group_cols, cube_cols, "transaction_id", "order_count"
        ),
        "customer_count": cube_distinct(
            orders, group_cols, cube_cols, "customer_id", "customer_count"
        ),
        "net_amount": cube_sum(orders, group_cols, cube_cols, "net_amount"),
    }
    cells = union_by_name(list(measures.values())).groupBy(
        *group_cols, SUMMED_OVER, *cube_cols
    )
    return cells.agg(*(F.sum(name).alias(name) for name in measures)).fillna(
        {"customer_count": 0}
    )


def growth(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue with month-over-month and year-over-year ratios and a year-to-date total."""
    monthly = (
        lines.filter(all_not_null("transaction_date"))
        .groupBy(currency(), month_of("transaction_date").alias("month_start"))
        .agg(F.sum("net_amount").alias("net_amount"))
    )
    month_window = Window.partitionBy("currency").orderBy("month_start")
    ytd_window = Window.partitionBy("currency", F.year("month_start")).orderBy(
        "month_start"
    )
    return fill_periods(monthly, "currency", "month_start", "month").withColumns(
        {
            "month_ratio": safe_divide(
                "net_amount", F.lag("net_amount", 1).over(month_window)
            ),
            "year_ratio": safe_divide(
                "net_amount", F.lag("net_amount", 12).over(month_window)
            ),
            "year_to_date": F.sum("net_amount").over(ytd_window),
        }
    )


def daily_trend(lines: DataFrame) -> DataFrame:
    """Compute daily sales with rolling totals, flagging order counts above twice or below half the baseline.

    The baseline is the median for the same weekday over the previous seven weeks, so it is robust to a single spike.
    """
    daily = (
        lines.filter(all_not_null("transaction_date"))
        .groupBy(currency(), F.col("transaction_date").alias("sales_date"))
        .agg(order_count(), F.sum("net_amount").alias("net_amount"))
    )
    day_window = Window.partitionBy("currency").orderBy("sales_date")
    lags = [
        F.lag("order_count", 7 * weeks).over(day_window)
        for weeks in range(1, _BASELINE_WEEKS + 1)
    ]
    orders = F.col("order_count")
    baseline = F.col("usual_orders")
    volume_flag = (
        F.when(orders > 2 * baseline, "high")
        .when(2 * orders < baseline, "low")
        .otherwise("normal")
    )
    return (
        fill_periods(daily, "currency", "sales_date", "day")
        .withColumns(
            {
                "net_7_days": F.sum("net_amount").over(day_window.rowsBetween(-6, 0)),
                "net_30_days": F.sum("net_amount").over(day_window.rowsBetween(-29, 0)),
                "usual_orders": F.when(
                    lags[-1].isNotNull(),
                    F.sort_array(F.array(*lags))[_BASELINE_WEEKS // 2],
                ),
            }
        )
        .withColumn("flag", F.when(baseline > 0, volume_flag))
    )


def after_refunds(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute monthly sales net of refunds paid that month. A refund uses the currency of its order's first line."""
    sales = lines.groupBy(
        order_id(), month_of("transaction_date").alias("month_start"), currency()
    ).agg(
        F.sum("net_amount").alias("sales_amount"), F.min("seq_no").alias("first_line")
    )
    refunds = returns.groupBy(
        "order_id", month_of("return_ts").alias("month_start")
    ).agg(F.sum("refund_amount").alias("refund_amount"))
    # After aggregation an order has at most one row per month and currency, so window partitions stay small.
    order_currency = F.min_by("currency", "first_line").over(
        Window.partitionBy("order_id")
    )
    return (
        union_by_name([sales, refunds])
        .withColumn(
            "currency",
            F.when(all_not_null("first_line"), F.col("currency")).otherwise(
                order_currency
            ),
        )
        .groupBy("month_start", "currency")
        .agg(
            sum_or_zero("sales_amount").alias("sales_amount"),
            sum_or_zero("refund_amount").alias("refund_amount"),
        )
        .withColumn("kept_amount", F.col("sales_amount") - F.col("refund_amount"))
    )


def by_coupon(lines: DataFrame) -> DataFrame:
    """Aggregate orders, customers, repeat customers, amounts and discount share by coupon, including no coupon."""
    keys = ["coupon_code", "currency"]
    orders = lines.groupBy(
        "coupon_code", currency(), "customer_id", "transaction_id"
    ).agg(*_amount_sums())
    # The grouping sets emit one row per order and one per customer in each group, giving both distinct counts.
    subtotals = orders.groupingSets(
        [[*keys, "transaction_id"], [*keys, "customer_id"]],
        *keys,
        "transaction_id",
        "customer_id",
    ).agg(F.count("*").alias("orders"), *(F.sum(name).alias(name) for name in _AMOUNTS))
    return (
        subtotals.groupBy(*keys)
        .agg(
            F.count("transaction_id").alias("order_count"),
            F.count("customer_id").alias("customer_count"),
            F.count_if(all_not_null("customer_id") & (F.col("orders") > 1)).alias(
                "repeat_customers"
            ),
            *(
                F.sum(F.when(all_not_null("transaction_id"), F.col(name))).alias(name)
                for name in _AMOUNTS
            ),
        )
        .withColumn("discount_share", safe_divide("discount_amount", "gross_amount"))
    )
