"""Test the scheduled pipeline, from landing files to the daily summary, and its CLI."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_matches_reference, run_with_crashes, collect_sorted
from tillhouse.__main__ import main
from tillhouse.facts import FEEDS, ORDER_ITEMS, SHIPMENTS
from tillhouse.jobs.summary import (
    TOTALS,
    follow_gold,
    refresh_summary,
    refresh_summary_from_gold,
    summarize,
)
from tillhouse.lakehouse import Lakehouse
from tillhouse.plans import catalog, layers
from tillhouse.sources.archive import LANDING_FILES, split_at_cut_over, read_archive
from tillhouse.sources.landing import restore_files
from tillhouse.sources.tables import Table


@pytest.fixture
def lake(lake: Lakehouse) -> Lakehouse:
    return replace(lake, audited=True)


@pytest.fixture
def sales(spark):
    """Return a factory that builds one gold order line per given date, with quantity 1 and a null currency."""

    def create_lines(*days: str) -> DataFrame:
        amounts = (f"1 AS {column}" for column in TOTALS.values())
        lines = spark.sql(
            f"SELECT posexplode(array{days}) AS (line, day), string(NULL) AS unit_price_currency"
        )
        return lines.selectExpr(
            "line",
            "try_cast(day AS date) AS transaction_date",
            "unit_price_currency",
            *amounts,
        )

    return create_lines


def test_refresh_recomputes_only_last_thirty_days(spark, lake, sales):
    gold = Table(spark, lake.path("gold", "lines"), month_of="transaction_date")
    path = lake.path("gold", "summary")
    for latest_date in ("2025-02-15", "2025-03-01"):
        gold.append(sales("undated", "2025-01-29", "2025-01-30", latest_date))
        refresh_summary_from_gold(gold, path)
    expected = [
        (None, 1),
        ("20250129", 1),
        ("20250130", 2),
        ("20250215", 1),
        ("20250301", 1),
    ]

    assert (
        collect_sorted(lake.read("gold", "summary"), "date_id", "total_quantity")
        == expected
    )
    assert (
        collect_sorted(
            refresh_summary(gold.read(), path).read(), "date_id", "total_quantity"
        )
        == expected
    )
    assert (
        collect_sorted(
            refresh_summary(gold.read().limit(0), path).read(),
            "date_id",
            "total_quantity",
        )
        == expected
    )


def test_change_feed_updates_historical_dates_and_deletes_empty_ones(
    spark, lake, sales
):
    gold = Table(
        spark,
        lake.path("gold", "lines"),
        ["line"],
        "transaction_date",
        change_feed=True,
    )
    for days in [
        ("2024-01-05", "2024-03-01", "2025-03-01", "undated"),
        ("2024-02-05", "2024-03-02"),
    ]:
        gold.merge(sales(*days))
        summary = run_with_crashes(
            follow_gold, gold, *lake.output("live", "daily_summary")
        )
        assert collect_sorted(summary.read()) == collect_sorted(summarize(gold.read()))
    assert collect_sorted(summary.read(), "date_id") == [
        (None,),
        ("20240205",),
        ("20240302",),
        ("20250301",),
    ]


def test_empty_months_increment_commit_version_without_changing_summary(
    spark, odd_archive
):
    two_months_early = date(2025, 7, 1)
    change_feed = layers.gold_change_feed(spark, odd_archive, two_months_early)
    summary = layers.stored_gold_to_summary(spark, odd_archive, two_months_early)

    renumbered = change_feed.withColumn(
        "commit_version", change_feed.commit_version - 2
    )
    assert_matches_reference(renumbered, odd_archive, "gold_change_feed")
    assert_matches_reference(summary, odd_archive, "stored_gold_to_summary")


def test_scheduled_run_handles_empty_landing_and_crashes_in_every_layer(
    spark, lake, odd_archive
):
    lake.run()
    assert collect_sorted(lake.control_counts()) == sorted(
        (feed.name, *[0] * 7) for feed in FEEDS
    )

    restore_files(read_archive(spark, odd_archive, LANDING_FILES), lake.landing)
    run_with_crashes(lake.run)
    assert_matches_reference(
        lake.control_counts(), odd_archive, "lakehouse_scheduled_run"
    )
    assert_matches_reference(
        lake.read("gold", "daily_summary"), odd_archive, "landing_to_daily_summary"
    )


def test_cli_backfills_loads_and_queries_lakehouse(
    spark, lake, tmp_path_factory, odd_archive
):
    def run_cli(*args: str) -> DataFrame:
        output = str(tmp_path_factory.mktemp("command") / "result")
        main([*args, "--output", output])
        return spark.read.parquet(output)

    history, increments = split_at_cut_over(
        read_archive(spark, odd_archive, LANDING_FILES), column="modified_at"
    )
    restore_files(history, lake.landing)
    assert not run_cli("backfill", lake.root, SHIPMENTS.name).isEmpty()
    restore_files(increments, lake.landing)
    counts = run_cli("run", lake.root, "--masters", odd_archive, "--live", "--compact")

    assert_matches_reference(counts, odd_archive, "lakehouse_scheduled_run")
    assert_matches_reference(
        run_cli("sql", lake.root, "FROM gold_daily_summary"),
        odd_archive,
        "landing_to_daily_summary",
    )
    assert_matches_reference(lake.model().products, odd_archive, "dim_products")
    assert_matches_reference(
        run_cli("sql", lake.root, "FROM gold_dim_brands"), odd_archive, "dim_brands"
    )
    assert run_cli("expired", lake.root).isEmpty()
    line_count = lake.read("gold", ORDER_ITEMS.name).count()
    for totals in run_cli("query", "revenue_by_channel", lake.root), run_cli(
        "sql", lake.root, "FROM live_summary"
    ):
        assert sum(row.line_count for row in totals.collect()) == line_count


def test_cli_lists_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )
