"""Gap filling for time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import union_by_name
from tillhouse.sources.storage import materialize


def fill_periods(
    totals: DataFrame, series_col: str, period_col: str, unit: str
) -> DataFrame:
    """Fill gaps so that every series has one row per ``unit`` (day or month) across the date range of all series.

    ``totals`` has one row per series and period. Its other columns are measures, set to 0 for missing periods.
    """
    totals = materialize(totals)
    periods = totals.agg(
        F.sequence(F.min(period_col), F.max(period_col), F.expr(f"INTERVAL 1 {unit}"))
    ).scalar()
    date_spine = (
        totals.select(series_col)
        .distinct()
        .withColumn(period_col, periods)
        .withColumn(period_col, F.explode(period_col))
    )
    measures = (
        sum_or_zero(name).alias(name)
        for name in totals.columns
        if name not in (series_col, period_col)
    )
    return (
        union_by_name([totals, date_spine])
        .groupBy(series_col, period_col)
        .agg(*measures)
    )
