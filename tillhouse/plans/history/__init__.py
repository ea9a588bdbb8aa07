"""Historical queries: backfills, monthly merges and change feed processing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.facts import ORDER_ITEMS, RETURNS, SHIPMENTS
from tillhouse.functions.dates import months_between
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.jobs import backfill, repairs
from tillhouse.jobs.summary import follow_gold
from tillhouse.lakehouse import Lakehouse
from tillhouse.operators.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    snapshot_at,
    value_history,
)
from tillhouse.sources.archive import (
    CUT_OVER,
    archive_path,
    split_at_cut_over,
    read_archive,
    replay,
)
from tillhouse.sources.storage import materialize
from tillhouse.streaming.aggregates import filter_non_empty_groups, maintain_summary
from tillhouse.streaming.gold import collect_net_changes, gold_table, load_gold
from tillhouse.streaming.silver import merge_into_silver, silver_table


def backfill_order_items_then_daily(
    spark: SparkSession, data_dir: str, cut_over: date = CUT_OVER
) -> DataFrame:
    """Report rows read, rejected and inserted by the order line backfill and each subsequent daily load."""
    lake = Lakehouse.temporary(spark)
    silver_path = lake.path("silver", ORDER_ITEMS.name)
    log_path = lake.path("ledger", "loads")
    logger = backfill.load_logger(spark, ORDER_ITEMS, silver_path, log_path, cut_over)
    bronze = read_archive(spark, data_dir, ORDER_ITEMS.bronze_archive)
    for _ in replay(bronze, lake.path("bronze", ORDER_ITEMS.name), cut_over):
        lake.refine(ORDER_ITEMS, [logger])
        lake.publish(ORDER_ITEMS)
    return backfill.load_history(lake.read("ledger", "loads"))


def backfill_shipments_by_month(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2025, 8, 1),
) -> DataFrame:
    """Backfill gold shipments one month at a time and return the backfill ledger."""
    lake = Lakehouse.temporary(spark)
    silver = silver_table(spark, SHIPMENTS, lake.path("silver", SHIPMENTS.name))
    gold = gold_table(spark, SHIPMENTS, lake.path("gold", SHIPMENTS.name))
    merge_into_silver(
        SHIPMENTS,
        read_archive(spark, data_dir, SHIPMENTS.bronze_archive),
        silver,
        backfill.HISTORY,
    )
    backfill.backfill_by_month(
        SHIPMENTS, silver, gold, months_between(first_month, last_month)
    )
    return backfill.shipment_backfill_ledger(gold)


def backfill_returns_then_increments(
    spark: SparkSession, data_dir: str, cut_over: date = CUT_OVER
) -> DataFrame:
    """Backfill returns and report how incremental loads after the cutover restate each month."""
    lake = Lakehouse.temporary(spark)
    silver = silver_table(spark, RETURNS, lake.path("silver", RETURNS.name))
    gold = gold_table(spark, RETURNS, lake.path("gold", RETURNS.name))
    bronze = read_archive(spark, data_dir, RETURNS.bronze_archive)
    backfill.backfill_then_merge(RETURNS, bronze, silver, gold, cut_over)
    return backfill.returns_restatement(gold)


def shipments_merge_touched_months(
    spark: SparkSession, data_dir: str, cut_over: date = date(2025, 12, 1)
) -> DataFrame:
    """Merge shipments ingested since ``cut_over`` into gold and report the impact on each month."""
    gold = gold_table(
        spark, SHIPMENTS, Lakehouse.temporary(spark).path("gold", SHIPMENTS.name)
    )
    history, increments = split_at_cut_over(
        read_archive(spark, data_dir, SHIPMENTS.bronze_archive), cut_over
    )
    gold.merge(SHIPMENTS.to_fact(history), step=backfill.HISTORY)
    return backfill.merge_by_month(
        gold, materialize(SHIPMENTS.to_fact(increments)), backfill.INCREMENTS
    )


def shipments_change_feed(
    spark: SparkSession, data_dir: str, cut_over: date = CUT_OVER
) -> DataFrame:
    """Return the silver shipments change feed from a historical load and subsequent monthly loads."""
    silver = silver_table(
        spark, SHIPMENTS, Lakehouse.temporary(spark).path("silver", SHIPMENTS.name)
    )
    backfill.load_month_by_month(
        SHIPMENTS,
        read_archive(spark, data_dir, SHIPMENTS.bronze_archive),
        silver,
        cut_over,
    )
    return silver.read_changes().select(*SHIPMENTS.columns, CHANGE_TYPE, COMMIT_VERSION)


def changes_since_version(
    spark: SparkSession, data_dir: str, start_version: int = 1200
) -> DataFrame:
    """Compute one net change per return record modified at or after ``start_version``."""
    output = Lakehouse.temporary(spark).output("gold", "net_changes")
    changes_path = archive_path(data_dir, RETURNS.changes_archive)
    return collect_net_changes(
        spark, RETURNS, changes_path, *output, start_version
    ).read()


def silver_snapshot_at_version(
    spark: SparkSession, data_dir: str, version: int = 1000
) -> DataFrame:
    """Return a snapshot of the silver order lines as of commit ``version``, inclusive."""
    return snapshot_at(
        read_archive(spark, data_dir, ORDER_ITEMS.changes_archive),
        ORDER_ITEMS.key,
        version,
    )


def gold_purge_deleted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge gold order lines that were deleted in silver and return the purged rows."""
    output = Lakehouse.temporary(spark).output("gold", ORDER_ITEMS.name)
    gold = load_gold(
        spark, ORDER_ITEMS, archive_path(data_dir, ORDER_ITEMS.changes_archive), *output
    )
    purged_lines = repairs.purge_deleted(
        ORDER_ITEMS, read_archive(spark, data_dir, ORDER_ITEMS.changes_archive), gold
    )
    return cast_decimals_to_double(
        purged_lines.select(
            *gold.key, "date_id", "unit_price_currency", "net_amount", "deleted_version"
        )
    )


def summary_from_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily summary from the change feed alone, applying updates and deletes regardless of row age."""
    output = Lakehouse.temporary(spark).output("live", "summary")
    summary = maintain_summary(
        spark, archive_path(data_dir, ORDER_ITEMS.changes_archive), *output
    )
    return cast_decimals_to_double(filter_non_empty_groups(summary.read()))


def daily_summary_catch_up(
    spark: SparkSession, data_dir: str, first_run: date = date(2025, 12, 15)
) -> DataFrame:
    """Build the daily summary as of ``first_run``, then refresh the months affected by later changes."""
    lake = Lakehouse.temporary(spark)
    changes = read_archive(spark, data_dir, ORDER_ITEMS.changes_archive)
    for _ in replay(
        changes, lake.path("silver", ORDER_ITEMS.name), first_run, COMMIT_TIMESTAMP
    ):
        follow_gold(lake.publish(ORDER_ITEMS), *lake.output("live", "daily_summary"))
    return cast_decimals_to_double(lake.read("live", "daily_summary"))


def shipment_carrier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's carrier history, with the commit version range of each assignment."""
    return value_history(
        read_archive(spark, data_dir, SHIPMENTS.changes_archive),
        SHIPMENTS.key,
        "carrier",
    )


def bronze_reprocess_rescued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with day-first dates recovered from the rescue column and the warehouse promoted from it."""
    bronze = read_archive(spark, data_dir, ORDER_ITEMS.bronze_archive)
    repaired = repairs.reprocess_rescued(
        bronze, Lakehouse.temporary(spark).path("bronze", "repaired_order_items")
    )
    return repaired.read().select(*ORDER_ITEMS.key, "dt", "dt_source", "warehouse")
