"""Test that each streaming job matches its batch reference query after three runs with post-commit crashes."""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_reference,
    deliver_in_batches,
    run_with_crashes,
    collect_sorted,
)
from tillhouse.facts import ORDER_ITEMS, RETURNS, SHIPMENTS, Feed
from tillhouse.lakehouse import Lakehouse
from tillhouse.model import GoldModel
from tillhouse.sources.archive import DELIVERY_SCANS
from tillhouse.sources.tables import Table
from tillhouse.streaming import aggregates, customers, dedup, orders, tracking


def deliver_bronze_batches(lake: Lakehouse, archive: str, feed: Feed) -> Iterator[str]:
    return deliver_in_batches(
        archive, feed.bronze_archive, lake.path("bronze", feed.name)
    )


@pytest.fixture(scope="module")
def silver_commits(spark, odd_archive, tmp_path_factory) -> list[Path]:
    """Return silver commit paths. The earliest batch loads last, so the final commit updates already processed lines."""
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("lake")), audited=False)
    for _ in deliver_in_batches(
        odd_archive,
        ORDER_ITEMS.bronze_archive,
        lake.path("bronze", ORDER_ITEMS.name),
        late=True,
    ):
        silver = lake.refine(ORDER_ITEMS)
    assert not silver.last_changes().filter("change_type = 'update_preimage'").isEmpty()
    return sorted(Path(silver.path).glob("commit_version=*"))


@pytest.fixture
def silver_runs(lake, silver_commits) -> Iterator[str]:
    """Copy commits into a silver table one at a time, yielding the table path after each."""
    path = lake.path("silver", ORDER_ITEMS.name)
    return (
        str(shutil.copytree(commit, Path(path, commit.name)).parent)
        for commit in silver_commits
    )


@pytest.fixture
def output(lake) -> tuple[str, str]:
    return lake.output("gold", "live")


def test_hourly_revenue(spark, odd_archive, silver_runs, output):
    for silver_path in silver_runs:
        hourly_revenue = run_with_crashes(
            aggregates.maintain_hourly_revenue, spark, silver_path, *output
        )
    assert_matches_reference(
        hourly_revenue.read(), odd_archive, "stream_hourly_revenue"
    )


def test_category_demand(spark, odd_archive, silver_runs, output):
    products_df = GoldModel.from_archive(spark, odd_archive).products
    for silver_path in silver_runs:
        windows = run_with_crashes(
            aggregates.maintain_category_demand,
            spark,
            silver_path,
            products_df,
            *output,
        )
    assert_matches_reference(
        aggregates.category_demand(windows.read()),
        odd_archive,
        "stream_category_demand",
    )


def test_customer_totals(spark, odd_archive, silver_runs, output):
    for silver_path in silver_runs:
        totals = run_with_crashes(
            customers.maintain_customer_totals, spark, silver_path, *output
        )
    assert_matches_reference(totals.read(), odd_archive, "stream_customer_totals")


@pytest.mark.parametrize("late", [SHIPMENTS.bronze_archive, DELIVERY_SCANS])
def test_tracking_handles_late_data_on_either_side(
    spark, lake, odd_archive, output, late
):
    def deliver_source(name: str) -> Iterator[str]:
        return deliver_in_batches(
            odd_archive, name, lake.path("bronze", name), late=name == late
        )

    for shipments_path, scans_path in zip(
        deliver_source(SHIPMENTS.bronze_archive), deliver_source(DELIVERY_SCANS)
    ):
        tracking_table = run_with_crashes(
            tracking.track_shipments, spark, shipments_path, scans_path, *output
        )
    assert_matches_reference(tracking_table.read(), odd_archive, "shipment_tracking")


def test_summary_from_change_feed(spark, lake, odd_archive, output):
    table_name = ORDER_ITEMS.changes_archive
    feed_path = lake.path("silver", "feed")
    for changes_path in deliver_in_batches(
        odd_archive, table_name, feed_path, "commit_version", [1, 1200]
    ):
        summary = run_with_crashes(
            aggregates.maintain_summary, spark, changes_path, *output
        )
    assert_matches_reference(
        aggregates.filter_non_empty_groups(summary.read()),
        odd_archive,
        "summary_from_change_feed",
    )


def test_dedup_keys_expire_after_horizon(spark, lake, odd_archive, output):
    for bronze_path in deliver_bronze_batches(lake, odd_archive, ORDER_ITEMS):
        deduped = run_with_crashes(
            dedup.pass_after_horizon, spark, ORDER_ITEMS, bronze_path, *output
        )

    assert_matches_reference(deduped.read(), odd_archive, "stream_dedup_within_horizon")
    state_df = Table(spark, f"{deduped.path}/recent_keys").read()
    assert min(collect_sorted(state_df, "ingested_at")) == (datetime(2025, 12, 15),)


def test_drops_replays_and_keeps_late_arriving_records(
    spark, lake, odd_archive, output
):
    batches = deliver_in_batches(
        odd_archive,
        RETURNS.bronze_archive,
        lake.path("bronze", RETURNS.name),
        late=True,
    )
    for index, bronze_path in enumerate(batches):
        if index:
            shutil.copy(
                f"{bronze_path}/{index - 1}.parquet",
                f"{bronze_path}/{index - 1}-again.parquet",
            )
        deduped = run_with_crashes(dedup.drop_replays, spark, bronze_path, *output)
    assert_matches_reference(deduped.read(), odd_archive, "stream_drop_replays")
