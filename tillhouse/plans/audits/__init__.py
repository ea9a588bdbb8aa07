"""Data-quality queries over an archive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import FEEDS, ORDER_ITEMS, RETURNS, Feed
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.jobs.inference import store_inferred_types
from tillhouse.jobs.repairs import quarantine
from tillhouse.lakehouse import Lakehouse, open_model
from tillhouse.operators.joins import union_by_name
from tillhouse.quality import bronze, feeds, landing, reconciliation, timeliness
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import LANDING_FILES, read_archive
from tillhouse.sources.landing import archived_headers, archived_records


def _read_bronze_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_archive(spark, data_dir, feed.bronze_archive)


def _audit_all_feeds(
    spark: SparkSession, audit: Callable[[Feed], DataFrame]
) -> DataFrame:
    return union_by_name(
        run_concurrently(
            spark,
            lambda feed: audit(feed).select(F.lit(feed.name).alias("feed"), "*"),
            FEEDS,
        )
    )


def landing_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's column types from all landing files."""
    files = read_archive(spark, data_dir, LANDING_FILES)
    path = Lakehouse.temporary(spark).path("ledger", "inferred_types")
    inferred_types = store_inferred_types(
        archived_headers(files), archived_records(files), path
    )
    return inferred_types.read().drop("mean_position", "file_share")


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's distinct header layouts with their added, missing and reordered columns."""
    return landing.detect_schema_drift(
        archived_headers(read_archive(spark, data_dir, LANDING_FILES))
    )


def rescued_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each feed's rescued data column, with frequency and first occurrence."""
    return _audit_all_feeds(
        spark,
        lambda feed: bronze.profile_rescued_fields(
            _read_bronze_archive(spark, data_dir, feed)
        ),
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze records quarantined for a missing key, with the cause and source file."""
    lake = Lakehouse.temporary(spark)

    def quarantine_records(feed: Feed) -> DataFrame:
        table = quarantine(
            feed,
            lake.path("quarantine", feed.name),
            _read_bronze_archive(spark, data_dir, feed),
        )
        return table.read().select(
            "record_id", "cause", "order_id", "file_path", "ingested_at"
        )

    return _audit_all_feeds(spark, quarantine_records)


def silver_conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and conversion failures for each string column converted in silver."""
    return _audit_all_feeds(
        spark,
        lambda feed: bronze.profile_conversion_failures(
            feed, _read_bronze_archive(spark, data_dir, feed)
        ),
    )


def price_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices and discounts distorted by stripping non-digit characters."""
    return cast_decimals_to_double(
        bronze.find_distorted_prices(_read_bronze_archive(spark, data_dir, ORDER_ITEMS))
    )


def order_item_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate order lines as harmless redeliveries or discarded corrections."""
    return bronze.classify_duplicates(
        ORDER_ITEMS, _read_bronze_archive(spark, data_dir, ORDER_ITEMS)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file's bronze row count by processing outcome."""
    return _audit_all_feeds(
        spark,
        lambda feed: bronze.reconcile_row_counts(
            feed, _read_bronze_archive(spark, data_dir, feed)
        ),
    )


def returns_lost_in_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns missing from gold due to merge key collisions on order and timestamp."""
    return bronze.find_lost_returns(
        _read_bronze_archive(spark, data_dir, RETURNS),
        open_model(spark, data_dir).returns,
    )


def change_feed_commit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report change volume, invalid keys and resulting table size for each commit in the three change feeds."""

    def audit_feed(feed: Feed) -> DataFrame:
        return feeds.audit_commits(
            read_archive(spark, data_dir, feed.changes_archive), feed.key
        )

    return feeds.with_table_size(_audit_all_feeds(spark, audit_feed))


def changed_column_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which columns change value in order line updates."""
    return feeds.profile_changed_columns(
        read_archive(spark, data_dir, ORDER_ITEMS.changes_archive), ORDER_ITEMS.key
    )


def summary_missed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving sales that fall outside the daily summary's 30-day refresh window."""
    return cast_decimals_to_double(
        timeliness.missed_by_refresh(
            ORDER_ITEMS.to_silver(_read_bronze_archive(spark, data_dir, ORDER_ITEMS))
        )
    )


def refresh_window_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines the summary would miss at different refresh window sizes."""
    return timeliness.refresh_window_choices(
        ORDER_ITEMS.to_silver(_read_bronze_archive(spark, data_dir, ORDER_ITEMS))
    )


def load_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily load volume and time since its last load."""
    return timeliness.load_gaps(
        _audit_all_feeds(
            spark,
            lambda feed: timeliness.daily_loads(
                _read_bronze_archive(spark, data_dir, feed)
            ),
        )
    )


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag in days by feed and month."""
    return _audit_all_feeds(
        spark,
        lambda feed: timeliness.arrival_lag(
            feed, _read_bronze_archive(spark, data_dir, feed)
        ),
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order lines, shipments and returns into one status row per order."""
    model = open_model(spark, data_dir)
    return reconciliation.reconcile_orders(
        model.lines,
        model.shipments,
        model.returns,
        [model.stored(feed) for feed in FEEDS],
    )


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile refunds against payments for each returned order and product."""
    model = open_model(spark, data_dir)
    return cast_decimals_to_double(
        reconciliation.reconcile_refunds(model.lines, model.returns)
    )


def orphan_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each foreign key in the gold model for orphaned rows."""
    return reconciliation.check_foreign_keys(open_model(spark, data_dir))
