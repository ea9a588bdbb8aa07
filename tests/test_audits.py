"""Test audits against hand-computed results and invariants that hold for any input. The dirty data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.shop import make_sample_model
from tests.support import assert_rows, parse_table
from tillhouse.facts import FEEDS, ORDER_ITEMS, RETURNS, SHIPMENTS
from tillhouse.model import GoldModel
from tillhouse.plans import audits
from tillhouse.quality import bronze, feeds, landing, reconciliation, timeliness
from tillhouse.sources.archive import read_archive


@pytest.fixture(scope="module")
def shop(spark) -> GoldModel:
    return make_sample_model(spark)


@pytest.fixture(scope="module")
def records(spark) -> DataFrame:
    """Shipments with a replay (1), a re-sent record (3), a correction (5) and a record with a null key (6)."""
    schema = (
        "record_id long, order_id long, shipment_id long, order_dt string, carrier string, file_path string, "
        "ingested_at timestamp_ntz, rescued_data string"
    )
    rows = """
        1 1 1 2025-01-01 dhl a 2025-01-02 {"dock":"7"}
        1 1 1 2025-01-01 dhl a 2025-01-02 {"dock":"7"}
        2 2 1 n/a        dhl a 2025-01-02 -
        3 2 1 n/a        dhl b 2025-01-05 {"dock":null,"Dock":1}
        4 3 1 2024-11-01 dhl a 2025-01-02 {"dock":"7"},null]
        5 3 1 2025-02-30 ups b 2025-01-05 {"dock":
        6 - 1 -          dhl b 2025-01-05 -
    """
    return parse_table(spark, schema, rows)


@pytest.fixture(scope="module")
def changes(spark) -> DataFrame:
    schema = "order_id long, size int, colour string, change_type string, commit_version long, commit_timestamp date"
    rows = """
        1 5 red insert           0 2025-01-01
        2 6 -   insert           0 2025-01-01
        2 7 -   insert           0 2025-01-01
        - 7 -   insert           0 2025-01-01
        1 5 red update_preimage  3 2025-01-02
        1 5 -   update_postimage 3 2025-01-02
        2 7 -   update_preimage  3 2025-01-02
        2 7 -   update_postimage 3 2025-01-02
        1 5 -   delete           4 2025-01-02
    """
    return parse_table(spark, schema, rows)


def test_rescued_field_profile_counts_records_and_groups_malformed_json_under_null(
    records,
):
    expected = """
        dock 2 2 2025-01-02 2025-01-05
        Dock 1 1 2025-01-05 2025-01-05
        -    2 2 2025-01-02 2025-01-05
    """
    assert_rows(bronze.profile_rescued_fields(records), expected)


def test_conversion_failures(records):
    assert_rows(
        bronze.profile_conversion_failures(SHIPMENTS, records), "order_dt 6 1 3 2 n/a"
    )


def test_classifies_duplicates(records):
    expected = """
        1 1 2 1 1 replayed 1 1 0
        2 1 2 2 1 resent   2 3 3
        3 1 2 2 2 conflict 4 5 3
    """
    assert_rows(bronze.classify_duplicates(SHIPMENTS, records), expected)


def test_reconciles_row_counts_per_file(records):
    assert_rows(
        bronze.reconcile_row_counts(SHIPMENTS, records), "a 4 1 0 2 1 \n b 3 0 1 0 2"
    )


def test_return_with_duplicate_timestamp_is_reported_as_lost(spark):
    schema = (
        "record_id long, order_id long, return_ts string, order_dt string, reason string, return_id long, "
        "product_id long, refund_amount int, ingested_at timestamp_ntz"
    )
    rows = """
        1 1 2025-01-05T10:00:00  - - 11 100 5 2025-01-06
        2 1 2025-01-05T10:00:00Z - - 12 200 7 2025-01-06
    """
    bronze_df = parse_table(spark, schema, rows)
    assert_rows(
        bronze.find_lost_returns(bronze_df, RETURNS.to_fact(bronze_df)),
        "11 1 2025-01-05T10:00:00 100 5 12",
    )


def test_arrival_lag_and_load_gaps(records):
    expected_gaps = """
        2025-01-02 4 1 0
        2025-01-03 0 0 1
        2025-01-04 0 0 2
        2025-01-05 3 1 0
    """
    assert_rows(timeliness.arrival_lag(SHIPMENTS, records), "2025-01-01 2 1 62 62 62 1")
    loads_df = timeliness.daily_loads(records).withColumn("feed", F.lit(SHIPMENTS.name))
    assert_rows(timeliness.load_gaps(loads_df).drop("feed"), expected_gaps)


def test_refresh_misses_late_arriving_and_undated_lines(shop):
    ingested_at = (
        F.when(F.col("order_id") == 1, "2025-01-11")
        .otherwise("2025-03-06")
        .cast("timestamp_ntz")
    )
    lines_df = shop.stored(ORDER_ITEMS).withColumn("ingested_at", ingested_at)

    assert_rows(
        timeliness.missed_by_refresh(lines_df), "20250120 INR 1 1 100 \n - USD 1 1 50"
    )
    assert_rows(
        timeliness.refresh_window_choices(lines_df, [43, 44]),
        "43 4 1 2 0.5 \n 44 4 1 1 0.25",
    )


def test_commit_audit_reports_running_table_size(changes):
    expected = """
        0 2025-01-01 4 0 0 0 1 1 socks 4
        3 2025-01-02 0 2 2 0 0 0 socks 4
        4 2025-01-02 0 0 0 1 0 0 socks 3
    """
    commits_df = feeds.audit_commits(changes, ["order_id"]).withColumn(
        "feed", F.lit("socks")
    )
    assert_rows(feeds.with_table_size(commits_df), expected)


def test_changed_column_comparison_is_null_safe(changes):
    assert sorted(feeds.profile_changed_columns(changes, ["order_id"]).collect()) == [
        ("", 1, 1, 0.5),
        ("colour", 1, 1, 0.5),
    ]


def test_schema_drift_is_reported_once_per_header_layout(spark):
    rows = """
        order_shipments carrier,order_id,dock 2025-01-01
        order_shipments carrier,order_id,dock 2025-02-01
        stock           sku                   2025-01-01
    """
    files_df = parse_table(spark, "feed string, header string, modified_at date", rows)
    (layout,) = landing.detect_schema_drift(
        files_df.withColumn("header", F.split("header", ","))
    ).collect()
    assert (layout.file_count, *layout[-3:]) == (
        2,
        ["dock"],
        ["order_dt", "shipment_id"],
        True,
    )


def test_order_statuses(shop):
    expected = """
        1 2025-01-10 2 3 3 2025-01-25T23:59:59 true  returned
        2 2025-01-20 1 1 0 -                   false shipped
        3 2025-03-05 2 0 1 2025-03-06T08:00:00 false returned_unshipped
        4 -          1 0 0 -                   false unshipped
        8 -          0 0 1 2025-03-06T09:00:00 false no_order
        9 -          0 2 0 -                   false no_order
    """
    assert_rows(
        reconciliation.reconcile_orders(shop.lines, shop.shipments, shop.returns),
        expected,
    )


def test_refund_reconciliation_avoids_join_fan_out(shop):
    expected = """
        1 100 2 1 200 180 over
        1 200 1 1 20  20  full
        3 100 1 2 30  300 unknown
        8 -   1 0 5   -   no_line
    """
    assert_rows(reconciliation.reconcile_refunds(shop.lines, shop.returns), expected)


def test_null_foreign_keys_are_not_counted_as_orphans(shop):
    expected = """
        fact_order_items product_id    6 0 1 1
        fact_order_items customer_id   6 1 2 1
        fact_shipments   order_id      6 0 2 1
        fact_returns     order_id      5 0 1 1
        fact_returns     product_id    5 1 0 0
        dim_products     category_code 2 0 0 0
        dim_products     brand_code    2 0 1 1
        dim_brands       category_code 1 0 1 1
    """
    assert_rows(reconciliation.check_foreign_keys(shop), expected)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_row_and_conversion_counts_reconcile(spark, mixed_archive, feed):
    bronze_df = read_archive(spark, mixed_archive, feed.bronze_archive)
    file_counts = bronze.reconcile_row_counts(feed, bronze_df).collect()

    assert all(
        row.bronze_rows == row.replayed + row.rejected + row.superseded + row.in_gold
        for row in file_counts
    )
    assert sum(row.in_gold for row in file_counts) == feed.to_fact(bronze_df).count()
    for profile in bronze.profile_conversion_failures(feed, bronze_df).collect():
        assert profile.records == profile.missing + profile.failed + profile.converted


def test_thirty_day_window_sizing_matches_summary_missed_lines(spark, mixed_archive):
    sizing = (
        audits.refresh_window_sizing(spark, mixed_archive)
        .filter("window_days = 30")
        .first()
    )
    missed_count = (
        audits.summary_missed_lines(spark, mixed_archive)
        .agg(F.sum("missed_lines"))
        .first()[0]
    )
    assert sizing.missed_lines == missed_count > sizing.undated_lines > 0
