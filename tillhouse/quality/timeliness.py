"""Metrics for late-arriving data and its impact on the daily summary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.facts import ORDER_ITEMS, RETURNS, SHIPMENTS, Feed
from tillhouse.functions.dates import date_key, to_day, month_of
from tillhouse.functions.money import safe_divide, sum_or_zero
from tillhouse.jobs.summary import REFRESH_DAYS
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.periods import fill_periods
from tillhouse.operators.ranking import cumulative_histogram, quantile
from tillhouse.reports.columns import currency
from tillhouse.sources.storage import materialize

_BUSINESS_DATES = {
    ORDER_ITEMS.name: "dt",
    SHIPMENTS.name: "order_dt",
    RETURNS.name: "return_ts",
}
_QUANTILES = {"p50_days": "0.5", "p95_days": "0.95", "p99_days": "0.99"}


def arrival_lag(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Compute exact quantiles of the lag in days from business date to ingestion, per ingestion month."""
    lag = F.datediff(to_day("ingested_at"), to_day(_BUSINESS_DATES[feed.name])).alias(
        "lag"
    )
    records = feed.clean(feed.with_key(bronze)).select(
        "record_id", month_of("ingested_at").alias("month_start"), lag
    )
    histogram = (
        records.distinct()
        .groupBy("month_start", "lag")
        .agg(F.count("lag").alias("records"))
    )
    return (
        cumulative_histogram(
            histogram.filter(F.col("records") > 0), ["month_start"], "lag", "records"
        )
        .groupBy("month_start")
        .agg(
            F.sum("records").alias("records"),
            *(
                quantile("lag", probability).alias(name)
                for name, probability in _QUANTILES.items()
            ),
            F.max("lag").alias("max_days"),
            sum_or_zero(F.when(F.col("lag") > REFRESH_DAYS, F.col("records"))).alias(
                f"over_{REFRESH_DAYS}_days"
            ),
        )
    )


def daily_loads(bronze: DataFrame) -> DataFrame:
    """Count the rows and files ingested each day, including replays."""
    by_load_date = bronze.groupBy(to_day("ingested_at").alias("load_date"))
    return by_load_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_path").alias("file_count"),
    )


def load_gaps(loads: DataFrame) -> DataFrame:
    """Fill in missing load dates for each ``feed`` and add the number of days since its last load.

    The date range spans all feeds, so a stalled feed is visible while the others keep loading.
    """
    running_window = Window.partitionBy("feed").orderBy("load_date")
    last_load = F.max(F.when(F.col("row_count") > 0, F.col("load_date"))).over(
        running_window
    )
    return fill_periods(loads, "feed", "load_date", "day").withColumn(
        "silent_days", F.datediff("load_date", last_load)
    )


def _sales_by_delay(
    silver_lines: DataFrame, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate order lines ingested after the initial load by load day, transaction date and currency.

    ``delay`` is the number of days from the transaction date to the latest one ingested as of that load.
    It is null if the transaction date is null.
    """
    lines = ORDER_ITEMS.enrich(silver_lines)
    sales = lines.groupBy(
        to_day("ingested_at").alias("load_day"), "transaction_date", currency()
    )
    sales = materialize(
        sales.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    # An unpartitioned window is safe here because there is only one row per load day.
    load_window = Window.orderBy("load_day")
    refreshes = (
        sales.groupBy("load_day")
        .agg(F.max("transaction_date").alias("newest"))
        .select(
            "load_day",
            F.max("newest").over(load_window).alias("newest"),
            F.lag("load_day").over(load_window).alias("previous_load"),
        )
        .filter(all_not_null("previous_load"))
    )
    return sales.join(refreshes, "load_day").withColumn(
        "delay", F.datediff("newest", "transaction_date")
    )


def missed_by_refresh(
    silver_lines: DataFrame, lookback_days: int = REFRESH_DAYS
) -> DataFrame:
    """Return the sales missed by a summary built after the initial load and refreshed after each subsequent load.

    An order line is missed if its transaction date is null or more than ``lookback_days`` before the latest one
    ingested as of its load.
    """
    agg_exprs = {
        "missed_lines": F.count("*"),
        "missed_quantity": F.sum("quantity"),
        "missed_net_amount": F.sum("net_amount"),
    }
    return (
        _sales_by_delay(silver_lines, agg_exprs)
        .filter(F.col("delay").isNull() | (F.col("delay") > lookback_days))
        .groupBy(date_key("transaction_date").alias("date_id"), "currency")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )


def refresh_window_choices(
    silver_lines: DataFrame, windows: Sequence[int] = (7, 14, 30, 60, 90, 180)
) -> DataFrame:
    """Count the order lines from incremental loads that the summary would miss for each refresh window length.

    Missed lines include ``undated_lines``, which fall outside every window.
    """

    def count_lines_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("lines")))

    is_undated = F.col("delay").isNull()
    return (
        _sales_by_delay(silver_lines, {"lines": F.count("*")})
        .withColumn("window_days", F.explode(F.lit(list(windows))))
        .groupBy("window_days")
        .agg(
            F.sum("lines").alias("later_lines"),
            count_lines_where(is_undated).alias("undated_lines"),
            count_lines_where(
                is_undated | (F.col("delay") > F.col("window_days"))
            ).alias("missed_lines"),
        )
        .withColumn("missed_share", safe_divide("missed_lines", "later_lines"))
    )
