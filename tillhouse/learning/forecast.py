"""Daily demand forecasting by category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, sum_or_zero
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.joins import union_by_name
from tillhouse.reports.columns import with_product
from tillhouse.sources.storage import materialize

PROFILE_WEEKS = 52
SHARE_WEEKS = 13
LEVEL_WEEKS = 6


def forecast_units(
    lines: DataFrame, products: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast units for ``horizon_days`` days from ``start`` using earlier sales, and return them with the actuals.

    The forecast is the recent overall sales level, times weekday seasonality, times the category's share of sales.
    Pooling categories reduces noise from small ones, and medians are robust to flash sales and outages.
    """

    def in_lookback(weeks: int) -> Column:
        return F.col("day").between(
            start - timedelta(weeks=weeks), start - timedelta(days=1)
        )

    sales = lines.filter(all_not_null("transaction_date", "quantity")).select(
        "product_id", "transaction_date", "quantity"
    )
    daily_by_category = materialize(
        with_product(sales, products, "category_code")
        .filter(all_not_null("category_code"))
        .groupBy("category_code", F.col("transaction_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    history = daily_by_category.filter(in_lookback(PROFILE_WEEKS))
    date_spine = history.agg(
        F.sequence(F.min("day"), F.lit(start - timedelta(days=1))).alias("days")
    )
    daily_totals = materialize(
        union_by_name([history, date_spine.select(F.explode("days").alias("day"))])
        .groupBy("day", F.weekday("day").alias("weekday"))
        .agg(sum_or_zero("units").alias("units"))
    )
    seasonality = daily_totals.groupBy("weekday").agg(
        F.median("units").alias("usual_units")
    )
    level = (
        daily_totals.filter(in_lookback(LEVEL_WEEKS))
        .join(seasonality, "weekday")
        .agg(F.median(safe_divide("units", "usual_units")))
    )
    recent_units = F.sum(F.when(in_lookback(SHARE_WEEKS), F.col("units")))
    category_share = safe_divide(
        "recent_units", daily_totals.agg(recent_units).scalar()
    )
    return (
        daily_by_category.filter(F.col("day") < start)
        .groupBy("category_code")
        .agg(recent_units.alias("recent_units"))
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    F.lit(start), F.lit(start + timedelta(days=horizon_days - 1))
                )
            ),
        )
        .withColumn("weekday", F.weekday("day"))
        .join(seasonality, "weekday", "left")
        .join(daily_by_category, ["category_code", "day"], "left")
        .select(
            "category_code",
            F.col("day").alias("forecast_date"),
            F.coalesce("units", F.lit(0)).alias("actual_units"),
            F.greatest(
                level.scalar() * F.col("usual_units") * category_share, F.lit(0.0)
            ).alias("forecast_units"),
        )
    )
