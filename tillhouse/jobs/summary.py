"""The daily sales summary by date and currency. Currencies are never converted."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, month_of
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merge import upsert
from tillhouse.reports.columns import currency
from tillhouse.sources.readers import stream_changes
from tillhouse.sources.tables import MONTH, TransactionId, Table
from tillhouse.streaming.runner import process_available_batches

# Lookback window that a refresh recomputes, measured from the latest sale.
REFRESH_DAYS = 30
SUMMARY_KEY = ("date_id", "currency")
# Maps each summary total to the gold column it sums.
TOTALS = {
    "total_quantity": "quantity",
    "total_gross_amount": "gross_amount",
    "total_discount_amount": "total_discount_amount",
    "total_tax_amount": "tax_amount",
    "total_net_amount": "net_amount",
}
GOLD_INPUT_COLUMNS = ("transaction_date", "unit_price_currency", *TOTALS.values())


def summary_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, SUMMARY_KEY)


def summarize(lines: DataFrame) -> DataFrame:
    """Aggregate gold order lines by date and currency. Nulls are ignored per column."""
    sum_exprs = (F.sum(column).alias(name) for name, column in TOTALS.items())
    daily_totals = lines.groupBy("transaction_date", currency()).agg(*sum_exprs)
    return daily_totals.select(
        date_key("transaction_date").alias("date_id"), "currency", *TOTALS
    )


def refresh_summary(
    lines: DataFrame, summary_path: str, days: int = REFRESH_DAYS
) -> Table:
    """Build the summary from all history if it is missing; otherwise recompute its last ``days`` days.

    Older days keep their stored totals even if they have late-arriving lines. Use
    ``quality.timeliness.missed_by_refresh`` to report what was missed, or ``follow_gold`` to include all late data.
    """
    summary = summary_table(lines.sparkSession, summary_path)
    if not summary.exists():
        summary.overwrite(summarize(lines))
    elif latest_date := lines.agg(F.max("transaction_date")).first()[0]:
        recent_totals = summarize(
            lines.filter(
                F.col("transaction_date") >= F.date_sub(F.lit(latest_date), days)
            )
        )
        # With one row per day and currency, a full overwrite is cheaper than change detection.
        summary.overwrite(upsert(summary.read(), recent_totals, SUMMARY_KEY))
    return summary


def refresh_summary_from_gold(
    gold: Table, summary_path: str, days: int = REFRESH_DAYS, fill_if_empty: bool = True
) -> Table:
    """Build the summary from the gold table, or refresh it reading only the partitions in the lookback window.

    With ``fill_if_empty``, an empty summary is fully rebuilt. This covers schedules that started before the first
    sale landed.
    """
    lines = gold.read(with_month=True)
    months = gold.months()
    summary = summary_table(gold.spark, summary_path)
    if summary.is_empty() if fill_if_empty else not summary.exists():
        summary.overwrite(summarize(lines))
    elif months:
        first_month = (months[-1] - timedelta(days=days)).replace(day=1)
        refresh_summary(lines.filter(F.col(MONTH) >= first_month), summary_path, days)
    return summary


def follow_gold(gold: Table, summary_path: str, checkpoint: str) -> Table:
    """Recompute the months that appear in gold's change feed, keeping the summary equal to a full rebuild.

    Both the preimage and postimage of an update are used, so a day is removed when its last line moves to another day.
    """
    summary = summary_table(gold.spark, summary_path)

    def recompute_changed_months(changes: DataFrame, txn_id: TransactionId) -> None:
        changed_months = {month for (month,) in changes.distinct().collect()}
        parts = [
            summarize(
                gold.read(with_month=True).filter(
                    _isin_null_safe(F.col(MONTH), changed_months)
                )
            )
        ]
        if summary.exists():
            is_stale = _isin_null_safe(
                F.trunc(F.to_date("date_id", "yyyyMMdd"), "month"), changed_months
            )
            parts.append(summary.read().filter(~is_stale))
        summary.overwrite(union_by_name(parts), txn_id)

    process_available_batches(
        stream_changes(gold.spark, gold.path).select(month_of("transaction_date")),
        checkpoint,
        recompute_changed_months,
        summary,
    )
    return summary


def _isin_null_safe(month: Column, months: Collection[date | None]) -> Column:
    """Null-safe ``isin``: the null month of undated lines matches if ``months`` contains ``None``."""
    return F.when(month.isNull(), None in months).otherwise(
        month.isin([value for value in months if value])
    )
