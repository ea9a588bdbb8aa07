"""Queries that train a model on earlier sales from an archive or lakehouse and score the remaining data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lakehouse import open_model
from tillhouse.learning import (
    forecast,
    recommendations,
    repeat_purchase,
    return_risk,
    segments,
)
from tillhouse.sources.archive import CUT_OVER


def return_risk_model(
    spark: SparkSession, data_dir: str, split: date = CUT_OVER
) -> DataFrame:
    """Predict the return probability of each order line on or after ``split``, alongside the actual outcome."""
    model = open_model(spark, data_dir)
    return return_risk.score_lines(model.lines, model.returns, model.products, split)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, as_of: date = CUT_OVER
) -> DataFrame:
    """Predict each existing customer's probability of ordering within 90 days, alongside the actual outcome."""
    return repeat_purchase.score_customers(open_model(spark, data_dir).lines, as_of)


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 12, 4)
) -> DataFrame:
    """Forecast daily units per category over a four-week horizon, alongside actuals."""
    model = open_model(spark, data_dir)
    return forecast.forecast_units(model.lines, model.products, start)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments by recency, order frequency and coupon use."""
    return segments.segment_customers(open_model(spark, data_dir).lines)


def product_recommendations(
    spark: SparkSession, data_dir: str, before: date = CUT_OVER
) -> DataFrame:
    """Recommend ten products each customer has not yet purchased, ranked by purchase likelihood."""
    model = open_model(spark, data_dir)
    return recommendations.recommend(model.lines, model.products, before)
