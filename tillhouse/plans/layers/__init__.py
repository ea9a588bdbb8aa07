"""Queries that run the layer jobs on an archive in a temporary lakehouse and return the output tables.

Single-layer queries run their job once, streaming directly from the archive. Multi-layer queries replay the archive
in arrival order: the historical load first, then the incremental data. Every job restarts from its checkpoint
between the two phases.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dimensions import BRANDS, CATEGORIES, CUSTOMERS, PRODUCTS, Dimension
from tillhouse.facts import (
    CORRECTED_ORDER_ITEMS,
    FEEDS,
    ORDER_ITEMS,
    RETURNS,
    SHIPMENTS,
    Feed,
)
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.jobs.inference import SCHEMA_FIT_SCHEMA, schema_fit
from tillhouse.jobs.summary import (
    GOLD_INPUT_COLUMNS,
    SUMMARY_KEY,
    refresh_summary,
    refresh_summary_from_gold,
)
from tillhouse.lakehouse import Lakehouse
from tillhouse.model import GoldModel
from tillhouse.operators.changes import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merge import INSERT_ONLY
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import (
    CUT_OVER,
    LANDING_FILES,
    archive_path,
    append_batches,
    split_at_cut_over,
    split_history_and_months,
    read_archive,
    replay,
)
from tillhouse.sources.landing import restore_files
from tillhouse.sources.tables import Table
from tillhouse.streaming.bronze import update_file_ledger
from tillhouse.streaming.gold import gold_table, load_gold
from tillhouse.streaming.silver import load_silver


def _read_landing_files(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    return read_archive(spark, data_dir, LANDING_FILES).filter(
        F.col("feed").isin([feed.name for feed in feeds])
    )


def _build_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lakehouse.temporary(spark)
    restore_files(_read_landing_files(spark, data_dir, [feed]), lake.landing)
    return (
        lake.ingest(feed)
        .read()
        .select("file_path", *feed.columns, "rescued_count", "rescued_data")
    )


def _build_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    output = Lakehouse.temporary(spark).output("silver", feed.name)
    silver = load_silver(
        spark, feed, archive_path(data_dir, feed.bronze_archive), *output
    )
    return silver.read().select(*feed.columns, *feed.sequence_by)


def _build_gold(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    output = Lakehouse.temporary(spark).output("gold", feed.name)
    return load_gold(
        spark, feed, archive_path(data_dir, feed.changes_archive), *output
    ).read()


def _replay_gold_by_month(
    lake: Lakehouse, data_dir: str, feed: Feed, cut_over: date
) -> Iterator[Table]:
    """Replay the archived change feed, yielding the gold table after the historical load and each monthly load."""
    changes = read_archive(lake.spark, data_dir, feed.changes_archive)
    for _ in append_batches(
        split_history_and_months(changes, cut_over, COMMIT_TIMESTAMP),
        lake.path("silver", feed.name),
    ):
        yield lake.publish(feed)


def _build_fact(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lakehouse.temporary(spark)
    for _ in replay(
        read_archive(spark, data_dir, feed.bronze_archive),
        lake.path("bronze", feed.name),
    ):
        lake.refine(feed)
        lake.publish(feed)
    return lake.read("gold", feed.name)


def _build_dimension(
    spark: SparkSession, data_dir: str, master: Dimension
) -> DataFrame:
    lake = Lakehouse.temporary(spark)
    lake.load_masters(data_dir, [master])
    return lake.model().dimension(master)


def _format_summary(summary: Table) -> DataFrame:
    return cast_decimals_to_double(summary.read()).orderBy(*SUMMARY_KEY)


def bronze_order_items_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order line CSV files into typed bronze rows with source file path and rescued data."""
    return _build_bronze(spark, data_dir, ORDER_ITEMS)


def bronze_shipments_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest shipment CSV files into typed bronze rows with source file path and rescued data."""
    return _build_bronze(spark, data_dir, SHIPMENTS)


def bronze_returns_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest returns CSV files into typed bronze rows with source file path and rescued data."""
    return _build_bronze(spark, data_dir, RETURNS)


def bronze_inferred_schema_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest shipment files with schema inference and report how well the schema fits each column."""
    lake = Lakehouse.temporary(spark)
    restore_files(_read_landing_files(spark, data_dir, [SHIPMENTS]), lake.landing)
    bronze = lake.ingest_undeclared(SHIPMENTS.name)
    return (
        schema_fit(bronze.read())
        if bronze
        else spark.createDataFrame([], SCHEMA_FIT_SCHEMA)
    )


def landing_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landing file with its size, load status and row count."""
    lake = Lakehouse.temporary(spark)
    restore_files(read_archive(spark, data_dir, LANDING_FILES), lake.landing)
    return (
        update_file_ledger(spark, lake.landing, *lake.output("ledger", "all_feeds"))
        .read()
        .drop("header")
    )


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate order lines, keeping the first record received per key."""
    return cast_decimals_to_double(_build_silver(spark, data_dir, ORDER_ITEMS))


def silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate shipments, keeping the latest record per key."""
    return _build_silver(spark, data_dir, SHIPMENTS)


def silver_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate returns, keeping the latest record per key and ignoring unchanged redeliveries."""
    return _build_silver(spark, data_dir, RETURNS)


def order_items_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each order line, preserving the sign and decimal places of prices."""
    return cast_decimals_to_double(
        _build_silver(spark, data_dir, CORRECTED_ORDER_ITEMS)
    )


def gold_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold order lines with computed amounts from the archived change feed."""
    return cast_decimals_to_double(_build_gold(spark, data_dir, ORDER_ITEMS))


def gold_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold shipments with carrier group and weekend flag from the archived change feed."""
    return _build_gold(spark, data_dir, SHIPMENTS)


def gold_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold returns with turnaround time and policy flags from the archived change feed."""
    return _build_gold(spark, data_dir, RETURNS)


def gold_change_feed(
    spark: SparkSession, data_dir: str, cut_over: date = CUT_OVER
) -> DataFrame:
    """Union the change feeds of the three gold tables from a historical load and subsequent monthly loads."""
    lake = Lakehouse.temporary(spark)

    def build_gold_changes(feed: Feed) -> DataFrame:
        *_, gold = _replay_gold_by_month(lake, data_dir, feed, cut_over)
        return (
            gold.read_changes()
            .withColumn("feed", F.lit(feed.name))
            .withColumnRenamed(feed.gold_key[0], "order_id")
        )

    line_changes, *other_changes = run_concurrently(spark, build_gold_changes, FEEDS)
    changes = union_by_name(
        [cast_decimals_to_double(line_changes), *other_changes]
    ).drop(COMMIT_TIMESTAMP)
    key_columns = [
        "feed",
        COMMIT_VERSION,
        CHANGE_TYPE,
        "order_id",
        *(feed.gold_key[1] for feed in FEEDS),
    ]
    return changes.select(*key_columns, *changes.drop(*key_columns).columns)


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table from bronze via silver and its change feed."""
    return cast_decimals_to_double(_build_fact(spark, data_dir, ORDER_ITEMS))


def fact_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipment fact table from bronze via silver and its change feed."""
    return _build_fact(spark, data_dir, SHIPMENTS)


def fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the returns fact table from bronze via silver and its change feed."""
    return _build_fact(spark, data_dir, RETURNS)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and amounts by day and currency over the full history."""
    path = Lakehouse.temporary(spark).path("gold", "daily_summary")
    return _format_summary(
        refresh_summary(GoldModel.from_archive(spark, data_dir).lines, path)
    )


def daily_summary_refresh(
    spark: SparkSession, data_dir: str, first_run: date = date(2025, 12, 15)
) -> DataFrame:
    """Build the daily summary as of ``first_run``, then run one refresh to recompute the last 30 days."""
    lake = Lakehouse.temporary(spark)
    gold = gold_table(spark, ORDER_ITEMS, lake.path("gold", ORDER_ITEMS.name))
    for batch in split_at_cut_over(
        read_archive(spark, data_dir, ORDER_ITEMS.bronze_archive), first_run
    ):
        gold.merge(
            ORDER_ITEMS.to_fact(batch).select(*gold.key, *GOLD_INPUT_COLUMNS),
            INSERT_ONLY,
        )
        refresh_summary_from_gold(
            gold, lake.path("gold", "daily_summary"), fill_if_empty=False
        )
    return _format_summary(lake.table("gold", "daily_summary"))


def stored_gold_to_summary(
    spark: SparkSession, data_dir: str, cut_over: date = CUT_OVER
) -> DataFrame:
    """Merge a historical load and monthly loads into gold, refreshing the daily summary from gold after each."""
    lake = Lakehouse.temporary(spark)
    for _ in _replay_gold_by_month(lake, data_dir, ORDER_ITEMS, cut_over):
        lake.summarize()
    return _format_summary(lake.table("gold", "daily_summary"))


def landing_to_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from the order landing files via the bronze, silver and gold tables.

    The historical files are loaded first. A scheduled run then loads the incremental files and builds the summary.
    """
    lake = Lakehouse.temporary(spark)
    history, increments = split_at_cut_over(
        _read_landing_files(spark, data_dir, [ORDER_ITEMS]), column="modified_at"
    )
    restore_files(history, lake.landing)
    lake.load(ORDER_ITEMS)
    restore_files(increments, lake.landing)
    lake.run([ORDER_ITEMS])
    return _format_summary(lake.table("gold", "daily_summary"))


def lakehouse_scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's control counts after a scheduled run over all landing files."""
    lake = Lakehouse.temporary(spark, audited=True)
    restore_files(_read_landing_files(spark, data_dir, FEEDS), lake.landing)
    lake.run()
    return lake.control_counts()


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each category."""
    return _build_dimension(spark, data_dir, CATEGORIES)


def dim_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each brand, flagging whether its category exists."""
    lake = Lakehouse.temporary(spark)
    lake.load_masters(data_dir, [BRANDS, CATEGORIES])
    return lake.checked_brands()


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each product."""
    return _build_dimension(spark, data_dir, PRODUCTS)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each customer."""
    return _build_dimension(spark, data_dir, CUSTOMERS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension from the earliest to the latest date across all fact tables."""
    return (
        Lakehouse.temporary(spark)
        .write_calendar(GoldModel.from_archive(spark, data_dir))
        .read()
    )
