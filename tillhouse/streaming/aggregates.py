"""Aggregates maintained incrementally from the change feed of the silver order lines.

Silver is already deduplicated. No watermarks are used, so late-arriving lines are always counted. Each job
selects its input columns up front, because Spark does not prune columns from inside a micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import ORDER_ITEMS
from tillhouse.facts.order_items import PRICING_COLUMNS, with_amounts
from tillhouse.functions.dates import date_key, to_day
from tillhouse.jobs.summary import TOTALS, summary_table
from tillhouse.operators.changes import with_change_sign, signed_count, signed_total
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.merge import MergeRule, increment_assignments
from tillhouse.reports.columns import currency
from tillhouse.sources.readers import stream_changes
from tillhouse.sources.tables import TransactionId, Table
from tillhouse.streaming.runner import process_available_batches

HOURLY_REVENUE_INPUT_COLUMNS = (
    "order_ts",
    "unit_price_currency",
    "coupon_code",
    *PRICING_COLUMNS,
)
CATEGORY_DEMAND_INPUT_COLUMNS = ("order_ts", "product_id", "quantity")
SUMMARY_INPUT_COLUMNS = ("dt", "unit_price_currency", *PRICING_COLUMNS)


def _stream_signed_lines(
    spark: SparkSession, changes_path: str, columns: Sequence[str]
) -> DataFrame:
    return with_change_sign(
        stream_changes(spark, changes_path), ORDER_ITEMS.key
    ).select("sign", *columns)


def _signed_sum(column: str) -> Column:
    """Sum ``column`` net of retractions. Like SQL ``SUM``, return null if no non-null values remain."""
    return F.when(signed_count(column) != 0, signed_total(column))


def _counter_merge_rule(counters: Sequence[str]) -> MergeRule:
    """Build a merge rule that increments the stored counters and deletes groups whose counters are all zero."""
    return MergeRule(
        assign=increment_assignments(counters),
        delete_if=" AND ".join(f"merged.{name} = 0" for name in counters),
    )


def filter_non_empty_groups(totals: DataFrame) -> DataFrame:
    """Return the aggregate groups with a non-zero line count.

    A group with no lines but non-zero totals stays in the table: only one of an update's two images has arrived.
    """
    return totals.filter("line_count != 0")


def maintain_hourly_revenue(
    spark: SparkSession, changes_path: str, table_path: str, checkpoint: str
) -> Table:
    """Maintain line counts, units and revenue by order hour and currency.

    The streaming aggregation holds one state row per hour and currency, so state grows with time rather than
    sales volume. Each micro-batch upserts the hours it updated.
    """
    table = Table(spark, table_path, ["hour_start", "currency"], month_of="hour_start")
    totals = (
        with_amounts(
            _stream_signed_lines(spark, changes_path, HOURLY_REVENUE_INPUT_COLUMNS)
        )
        .groupBy(
            F.window("order_ts", "1 hour")["start"].alias("hour_start"), currency()
        )
        .agg(
            F.sum("sign").alias("line_count"),
            signed_count("coupon_code").alias("coupon_lines"),
            _signed_sum("quantity").alias("units"),
            _signed_sum("net_amount").alias("net_amount"),
        )
    )

    # Merge replayed batches instead of skipping them: the merge is idempotent, and the state store must advance.
    def upsert_batch(updated_totals: DataFrame, _: TransactionId) -> None:
        table.merge(updated_totals, MergeRule(delete_if="merged.line_count = 0"))

    process_available_batches(totals, checkpoint, upsert_batch, table, mode="update")
    return table


def maintain_category_demand(
    spark: SparkSession,
    changes_path: str,
    products: DataFrame,
    table_path: str,
    checkpoint: str,
    days: int = 7,
) -> Table:
    """Maintain line counts and units by category over sliding windows of ``days`` days, starting each midnight.

    Each batch is pre-aggregated by product and day before the join, then by category and day before it is
    exploded into windows, so neither product skew nor window overlap multiplies the work. Read the table with
    ``category_demand``.
    """
    table = Table(spark, table_path, ["window_start", "category_code"])
    counters = {
        "line_count": F.sum("sign"),
        "lines_with_units": signed_count("quantity"),
        "units": signed_total("quantity"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in counters]
    window_starts = F.explode(F.sequence(F.date_sub("day", days - 1), "day"))

    def merge_batch(changes: DataFrame, txn_id: TransactionId) -> None:
        window_deltas = (
            changes.groupBy(to_day("order_ts").alias("day"), "product_id")
            .agg(*(agg_expr.alias(name) for name, agg_expr in counters.items()))
            .join(products.select("product_id", "category_code"), "product_id", "left")
            .groupBy("day", "category_code")
            .agg(*sum_exprs)
            .withColumn("first_day", window_starts)
            .groupBy(
                F.col("first_day").cast("timestamp_ntz").alias("window_start"),
                F.date_add("first_day", days).cast("timestamp_ntz").alias("window_end"),
                "category_code",
            )
            .agg(*sum_exprs)
        )
        table.merge(window_deltas, _counter_merge_rule(list(counters)), txn_id)

    process_available_batches(
        _stream_signed_lines(spark, changes_path, CATEGORY_DEMAND_INPUT_COLUMNS).filter(
            all_not_null("order_ts")
        ),
        checkpoint,
        merge_batch,
        table,
    )
    return table


def category_demand(window_totals: DataFrame) -> DataFrame:
    """Return the non-empty demand windows. ``units`` is null where no line has a quantity."""
    units = F.when(F.col("lines_with_units") != 0, F.col("units"))
    return (
        filter_non_empty_groups(window_totals)
        .withColumn("units", units)
        .drop("lines_with_units")
    )


def maintain_summary(
    spark: SparkSession, changes_path: str, table_path: str, checkpoint: str
) -> Table:
    """Maintain the daily summary by adding and retracting lines, applying updates and deletes of any age.

    Read the table with ``filter_non_empty_groups``.
    """
    summary = summary_table(spark, table_path)
    total_exprs = [signed_total(column).alias(name) for name, column in TOTALS.items()]

    def merge_batch(changes: DataFrame, txn_id: TransactionId) -> None:
        daily_deltas = (
            with_amounts(changes)
            .groupBy("dt", currency())
            .agg(F.sum("sign").alias("line_count"), *total_exprs)
        )
        summary_deltas = daily_deltas.select(
            date_key("dt").alias("date_id"), *daily_deltas.columns[1:]
        )
        summary.merge(
            summary_deltas, _counter_merge_rule(["line_count", *TOTALS]), txn_id
        )

    process_available_batches(
        _stream_signed_lines(spark, changes_path, SUMMARY_INPUT_COLUMNS),
        checkpoint,
        merge_batch,
        summary,
    )
    return summary
