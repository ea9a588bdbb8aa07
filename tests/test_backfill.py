"""Test that backfills are resumable and idempotent."""

from __future__ import annotations

from datetime import date

from tests.support import (
    RUN_TIMES,
    assert_matches_reference,
    deliver_in_batches,
    run_with_crashes,
    collect_sorted,
)
from tillhouse.facts import ORDER_ITEMS, RETURNS, SHIPMENTS, Feed
from tillhouse.functions.dates import months_between
from tillhouse.jobs import backfill
from tillhouse.lakehouse import Lakehouse
from tillhouse.sources.archive import read_archive
from tillhouse.sources.tables import Table
from tillhouse.streaming.gold import gold_table
from tillhouse.streaming.silver import merge_into_silver, silver_table


def create_tables(lake: Lakehouse, feed: Feed) -> tuple[Table, Table]:
    silver = silver_table(lake.spark, feed, lake.path("silver", feed.name))
    return silver, gold_table(lake.spark, feed, lake.path("gold", feed.name))


def test_months_between_spans_year_boundary():
    assert months_between(date(2024, 12, 31), date(2025, 1, 1)) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]
    assert months_between(date(2025, 2, 1), date(2025, 1, 1)) == []


def test_completed_months_are_skipped_regardless_of_order(spark, lake, odd_archive):
    silver, gold = create_tables(lake, SHIPMENTS)
    bronze_df = read_archive(spark, odd_archive, SHIPMENTS.bronze_archive)
    merge_into_silver(SHIPMENTS, bronze_df, silver)
    months = months_between(date(2025, 8, 1), date(2025, 10, 1))
    run_with_crashes(backfill.backfill_by_month, SHIPMENTS, silver, gold, months[::-1])
    backfill.backfill_by_month(SHIPMENTS, silver, gold, months)

    assert backfill.completed_months(gold) == months and gold.head().version == 2
    assert collect_sorted(gold.read()) == collect_sorted(
        SHIPMENTS.to_fact(bronze_df).filter("order_dt < DATE '2025-11-01'")
    )
    assert collect_sorted(backfill.shipment_backfill_ledger(gold))[-1] == (
        date(2025, 10, 1),
        0,
        0,
        0,
        0,
    )


def test_key_that_changes_month_during_backfill_is_not_duplicated(spark, lake):
    silver, gold = create_tables(lake, SHIPMENTS)
    for month in (1, 2):
        select_list = f"1 order_id, 1 shipment_id, '2025-0{month}-10' order_dt, 'dhl' carrier, {month} record_id"
        merge_into_silver(
            SHIPMENTS,
            spark.sql(f"SELECT {select_list}, TIMESTAMP_NTZ '2025-03-01' ingested_at"),
            silver,
        )
        backfill.backfill_by_month(SHIPMENTS, silver, gold, [date(2025, month, 1)])
    assert collect_sorted(gold.read(), "order_dt") == [(date(2025, 2, 10),)]


def test_gold_job_resumes_from_baseline_without_reloading_it(spark, lake, odd_archive):
    _, gold = create_tables(lake, SHIPMENTS)
    for _ in deliver_in_batches(
        odd_archive,
        SHIPMENTS.bronze_archive,
        lake.path("bronze", SHIPMENTS.name),
        cuts=RUN_TIMES[:1],
    ):
        silver = lake.refine(SHIPMENTS)
        run_with_crashes(backfill.build_baseline, SHIPMENTS, silver, gold)
    lake.publish(SHIPMENTS)

    assert_matches_reference(gold.read(), odd_archive, "fact_shipments")
    change_columns = (*SHIPMENTS.columns, "change_type")
    assert collect_sorted(gold.last_changes(), *change_columns) == collect_sorted(
        silver.last_changes(), *change_columns
    )


def test_returns_backfill_and_incremental_loads_recover_from_crashes(
    spark, lake, odd_archive
):
    silver, gold = create_tables(lake, RETURNS)
    bronze_df = read_archive(spark, odd_archive, RETURNS.bronze_archive)
    for _ in range(2):
        run_with_crashes(backfill.backfill_then_merge, RETURNS, bronze_df, silver, gold)

    assert_matches_reference(gold.read(), odd_archive, "fact_returns")
    assert_matches_reference(
        backfill.returns_restatement(gold),
        odd_archive,
        "backfill_returns_then_increments",
    )


def test_monthly_loads_do_not_publish_duplicate_commits(spark, lake, odd_archive):
    silver, _ = create_tables(lake, SHIPMENTS)
    bronze_df = read_archive(spark, odd_archive, SHIPMENTS.bronze_archive)
    for _ in range(2):
        run_with_crashes(backfill.load_month_by_month, SHIPMENTS, bronze_df, silver)
    assert_matches_reference(
        silver.read_changes(), odd_archive, "shipments_change_feed"
    )


def test_load_log_matches_reference_after_incremental_runs_and_crashes(
    spark, lake, odd_archive
):
    silver_path = lake.path("silver", ORDER_ITEMS.name)
    log_path = lake.path("ledger", "loads")
    logger = backfill.load_logger(spark, ORDER_ITEMS, silver_path, log_path)
    for _ in deliver_in_batches(
        odd_archive, ORDER_ITEMS.bronze_archive, lake.path("bronze", ORDER_ITEMS.name)
    ):
        run_with_crashes(lake.refine, ORDER_ITEMS, [logger])
    history_df = backfill.load_history(lake.read("ledger", "loads"))
    assert_matches_reference(history_df, odd_archive, "backfill_order_items_then_daily")
