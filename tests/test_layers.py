"""Test that silver, gold and dimension tables are the same regardless of input batching or where a run crashes."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_reference,
    deliver_in_batches,
    run_with_crashes,
    collect_sorted,
)
from tillhouse.dimensions import CUSTOMERS
from tillhouse.facts import CORRECTED_ORDER_ITEMS, ORDER_ITEMS, RETURNS, SHIPMENTS
from tillhouse.functions.dates import timestamp_literal
from tillhouse.jobs.repairs import purge_deleted, quarantine
from tillhouse.operators.changes import FEED_COLUMNS, snapshot_at
from tillhouse.sources.archive import read_archive
from tillhouse.sources.tables import Table
from tillhouse.streaming.gold import collect_net_changes, load_gold
from tillhouse.streaming.silver import load_dimension

SINGLE_CUTOFF = [datetime(2025, 10, 1)]
FEEDS_BY_NAME = {"order_items": ORDER_ITEMS, "shipments": SHIPMENTS, "returns": RETURNS}


def assert_change_feed_rebuilds_table(table: Table) -> None:
    snapshot_df = snapshot_at(table.read_changes(), table.key, table.head().version)
    assert collect_sorted(snapshot_df, *table.read().columns) == collect_sorted(
        table.read()
    )


@pytest.mark.parametrize("subject", FEEDS_BY_NAME)
def test_facts_match_reference_after_incremental_runs_and_crashes(
    lake, odd_archive, subject
):
    feed = FEEDS_BY_NAME[subject]
    for _ in deliver_in_batches(
        odd_archive,
        feed.bronze_archive,
        lake.path("bronze", feed.name),
        cuts=SINGLE_CUTOFF,
    ):
        silver = run_with_crashes(lake.refine, feed)
        gold = run_with_crashes(lake.publish, feed)

    assert_matches_reference(silver.read(), odd_archive, f"silver_{subject}")
    assert_matches_reference(gold.read(), odd_archive, f"fact_{subject}")
    assert {"file_path", "rescued_data", "processed_at"} <= set(silver.read().columns)
    assert not set(FEED_COLUMNS) & set(gold.read().columns)
    assert_change_feed_rebuilds_table(gold)
    assert (lake.refine(feed).head().version, lake.publish(feed).head().version) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    ("feed", "statement"),
    [
        (ORDER_ITEMS, "silver_order_items"),
        (SHIPMENTS, "silver_shipments"),
        (RETURNS, "silver_returns"),
        (CORRECTED_ORDER_ITEMS, "order_items_corrections_upsert"),
    ],
)
def test_silver_is_independent_of_batch_order(lake, odd_archive, feed, statement):
    for _ in deliver_in_batches(
        odd_archive,
        feed.bronze_archive,
        lake.path("bronze", feed.name),
        cuts=SINGLE_CUTOFF,
        late=True,
    ):
        silver = lake.refine(feed)
    assert_matches_reference(silver.read(), odd_archive, statement)


def test_gold_matches_reference_after_split_commit_timestamp_and_rebuild(
    spark, lake, odd_archive
):
    feed_path = lake.path("silver", "exported")
    for _ in deliver_in_batches(
        odd_archive, SHIPMENTS.changes_archive, feed_path, "commit_version", [1001]
    ):
        gold = run_with_crashes(
            load_gold, spark, SHIPMENTS, feed_path, *lake.output("gold", "first")
        )
    shutil.copy(f"{feed_path}/0.parquet", f"{feed_path}/replayed.parquet")
    load_gold(spark, SHIPMENTS, feed_path, *lake.output("gold", "first"))
    rebuilt = load_gold(spark, SHIPMENTS, feed_path, *lake.output("gold", "second"))

    assert_matches_reference(gold.read(), odd_archive, "gold_shipments")
    assert_matches_reference(rebuilt.read(), odd_archive, "gold_shipments")


def test_gold_processes_commit_backlog_in_small_batches(lake, odd_archive):
    for _ in deliver_in_batches(
        odd_archive, SHIPMENTS.bronze_archive, lake.path("bronze", SHIPMENTS.name)
    ):
        lake.refine(SHIPMENTS)
    gold = replace(lake, max_bytes=25_000).publish(SHIPMENTS)

    assert gold.head().version > 0
    assert_matches_reference(gold.read(), odd_archive, "fact_shipments")


def test_net_changes_match_reference_after_incremental_runs_and_crashes(
    spark, lake, odd_archive
):
    batches = deliver_in_batches(
        odd_archive,
        RETURNS.changes_archive,
        lake.path("silver", "feed"),
        "commit_version",
        [1201],
    )
    for feed_path in batches:
        net_changes = run_with_crashes(
            collect_net_changes,
            spark,
            RETURNS,
            feed_path,
            *lake.output("gold", "net"),
            1200,
        )
    assert_matches_reference(net_changes.read(), odd_archive, "changes_since_version")


def test_dimension_load_recovers_from_crashes_and_is_idempotent(
    spark, lake, odd_archive
):
    gold_path, checkpoint = lake.output("gold", CUSTOMERS.name)
    for bronze_path in deliver_in_batches(
        odd_archive, CUSTOMERS.archive, lake.path("bronze", "customers")
    ):
        run_with_crashes(
            load_dimension, spark, CUSTOMERS, bronze_path, gold_path, checkpoint
        )
    reloaded = load_dimension(
        spark, CUSTOMERS, bronze_path, gold_path, lake.checkpoint("gold", "again")
    )
    assert_matches_reference(reloaded.read(), odd_archive, "dim_customers")


def test_customer_updates_rewrite_only_affected_key_ranges(spark, lake, large_archive):
    source_df = read_archive(spark, large_archive, CUSTOMERS.archive)
    bronze_path = lake.path("bronze", "customers")
    updates = {"country": F.lit("ZZ"), "ingested_at": timestamp_literal("2030-01-01")}
    file_sets = []
    for batch_df in source_df, source_df.dropna().dropDuplicates(["customer_id"]).limit(
        3
    ).withColumns(updates):
        batch_df.write.mode("append").parquet(bronze_path)
        customers_df = load_dimension(
            spark, CUSTOMERS, bronze_path, *lake.output("gold", CUSTOMERS.name)
        ).read()
        file_sets.append(set(customers_df.inputFiles()))

    assert customers_df.filter("country = 'ZZ'").count() == 3
    assert (
        len(file_sets[0]) > 30
        and len(file_sets[0] - file_sets[1])
        == len(lake.superseded_folders(timedelta()))
        <= 3
    )


def test_quarantine_preserves_raw_values_and_is_idempotent(spark, lake, odd_archive):
    bronze_df = read_archive(spark, odd_archive, RETURNS.bronze_archive)
    first_run_df = quarantine(
        RETURNS, lake.path("quarantine", RETURNS.name), bronze_df
    ).read()
    second_run_df = quarantine(
        RETURNS, lake.path("quarantine", RETURNS.name), bronze_df
    ).read()

    assert collect_sorted(second_run_df) == collect_sorted(first_run_df)
    assert ("bad_return_ts", "2025-09-14 24:00:00") in collect_sorted(
        second_run_df, "cause", "return_ts"
    )
