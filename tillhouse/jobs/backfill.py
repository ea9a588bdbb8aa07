"""Batched historical backfills, and audit reports on how later loads changed the backfilled data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.facts import Feed
from tillhouse.functions.dates import to_day, month_of
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.changes import (
    INSERT,
    POSTIMAGE,
    get_after_images,
    has_change_type,
    with_change_sign,
)
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merge import (
    MergeRule,
    increment_assignments,
    update_if_changed,
)
from tillhouse.sources.archive import (
    CUT_OVER,
    before,
    split_at_cut_over,
    split_history_and_months,
)
from tillhouse.sources.tables import MONTH, TransactionId, Table
from tillhouse.streaming.gold import BASELINE_VERSION
from tillhouse.streaming.runner import BatchHandler
from tillhouse.streaming.silver import merge_into_silver

HISTORY = TransactionId("history")
INCREMENTS = TransactionId("increments")
_BASELINE = TransactionId("baseline")
_MONTH_STEP = "backfill "
# Gold table metadata key: the silver version that the first backfilled month was read from.
_STARTED_AT = "backfill_started_at"
_LOAD_COUNTS = ("rows_read", "rejected", "inserted")


def completed_months(gold: Table) -> list[date]:
    """Return the months already backfilled. Each month is recorded in the same commit as its rows."""
    txn_names = (name for name in gold.head().steps if name.startswith(_MONTH_STEP))
    return sorted(
        date.fromisoformat(name.removeprefix(_MONTH_STEP)) for name in txn_names
    )


def backfill_by_month(
    feed: Feed, silver: Table, gold: Table, months: Iterable[date]
) -> None:
    """Backfill gold from silver with one commit per month, in any order, skipping completed months.

    Each batch reads one silver partition. As long as gold contains only batches from the same silver version,
    their keys cannot overlap, so each batch is appended without a key lookup or a shuffle.
    """
    gold_head = gold.head()
    completed = set(completed_months(gold))
    silver_version = silver.head().version
    metadata = {_STARTED_AT: gold_head.marks.get(_STARTED_AT, silver_version)}
    can_append = (
        gold_head.version + 1 == len(completed)
        and metadata[_STARTED_AT] == silver_version
    )
    enriched = feed.enrich(silver.read(with_month=True))
    for month in months:
        if month in completed:
            continue
        txn_id = TransactionId(f"{_MONTH_STEP}{month}")
        month_rows = enriched.filter(f"{MONTH} = DATE '{month}'").selectExpr(
            *feed.gold_columns
        )
        if can_append:
            replace(gold, regroup=False).append(month_rows, txn_id, metadata)
        else:
            gold.merge(
                month_rows, update_if_changed(feed.gold_columns), txn_id, metadata
            )


def build_baseline(feed: Feed, silver: Table, gold: Table) -> None:
    """Run a one-time backfill of all silver months, then undated rows. The gold job resumes from this baseline."""
    if gold.head().includes(_BASELINE):
        return
    backfill_by_month(feed, silver, gold, silver.months())
    metadata = {
        BASELINE_VERSION: gold.head().marks.get(_STARTED_AT, silver.head().version)
    }
    undated = feed.to_gold(silver.read(with_month=True).filter(F.col(MONTH).isNull()))
    if undated.isEmpty():
        gold.append(undated, _BASELINE, metadata)
    else:
        gold.merge(undated, update_if_changed(feed.gold_columns), _BASELINE, metadata)


def shipment_backfill_ledger(gold: Table) -> DataFrame:
    """Return shipment counts for each backfilled month, including empty months."""
    completed = F.lit(completed_months(gold)).cast("array<date>")
    months = gold.spark.range(1).select(F.explode(completed).alias("month_start"))
    monthly_counts = (
        gold.read()
        .groupBy(month_of("order_dt").alias("month_start"))
        .agg(
            F.count("*").alias("shipments"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_if(F.col("carrier_group") == "Domestic").alias("domestic"),
            F.sum("is_weekend").alias("weekend"),
        )
    )
    return months.join(monthly_counts, "month_start", "left").fillna(0)


def backfill_then_merge(
    feed: Feed, bronze: DataFrame, silver: Table, gold: Table, cut_over: date = CUT_OVER
) -> None:
    """Backfill history into new tables (gold month by month), then merge all later records in one more commit."""
    history, increments = split_at_cut_over(bronze, cut_over)
    merge_into_silver(feed, history, silver, HISTORY)
    build_baseline(feed, silver, gold)
    merge_into_silver(feed, increments, silver, INCREMENTS)
    changes = feed.to_gold(get_after_images(silver.last_changes(), feed.key))
    gold.merge(changes, update_if_changed(feed.gold_columns), INCREMENTS)


def returns_restatement(gold: Table) -> DataFrame:
    """Count the gold returns inserted and updated by the latest commit, per month."""
    changes = (
        gold.last_changes()
        .filter(has_change_type(INSERT, POSTIMAGE))
        .withColumn("is_new", has_change_type(INSERT))
    )
    current = gold.read().select("return_ts", "is_late_return")
    final_count = F.count("is_late_return")
    added_count = F.count_if("is_new")
    return (
        union_by_name([current, changes.select("return_ts", "is_new")])
        .groupBy(month_of("return_ts").alias("month_start"))
        .agg(
            (final_count - added_count).alias("baseline_returns"),
            final_count.alias("final_returns"),
            added_count.alias("added"),
            F.count_if(~F.col("is_new")).alias("restated"),
            sum_or_zero("is_late_return").alias("final_late"),
        )
    )


def load_month_by_month(
    feed: Feed, bronze: DataFrame, silver: Table, cut_over: date = CUT_OVER
) -> None:
    """Load the history as version 0 of a new silver table, then each ingestion month as the next version."""
    for batch_id, batch in enumerate(split_history_and_months(bronze, cut_over)):
        merge_into_silver(feed, batch, silver, TransactionId("monthly load", batch_id))


def merge_by_month(
    table: Table, increment: DataFrame, txn_id: TransactionId | None = None
) -> DataFrame:
    """Merge an increment into a month-partitioned table and return merge metrics for each partition."""

    def count_by_month(df: DataFrame, **conditions: Column) -> DataFrame:
        count_exprs = (
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        )
        return df.groupBy(month_of(table.month_of).alias("month_start")).agg(
            *count_exprs
        )

    incoming_keys = increment.select(*table.key, F.lit(True).alias("replaced"))
    existing = table.read().join(incoming_keys, list(table.key), "left")
    table.merge(increment, step=txn_id)
    counts = union_by_name(
        [
            count_by_month(
                existing, rows_before=F.lit(True), rows_removed=F.col("replaced")
            ),
            count_by_month(increment, rows_written=F.lit(True)),
            count_by_month(table.read(), rows_after=F.lit(True)),
        ]
    )
    totals = counts.groupBy("month_start").agg(*_totals(counts.columns[1:]))
    return totals.withColumn(
        "touched", F.col("rows_removed") + F.col("rows_written") > 0
    )


def load_logger(
    spark: SparkSession,
    feed: Feed,
    silver_path: str,
    log_path: str,
    cut_over: date = CUT_OVER,
) -> BatchHandler:
    """Return an audit handler that logs daily silver loads. History is logged under the day before the cut-over.

    A catch-up run merges several days at once but still logs each day separately. Silver's change feed is read only
    for such runs or when an existing row was replaced; a single insert-only load just uses the change count.
    """
    log_table = Table(spark, log_path, ["load_date"])
    group_columns = (
        F.greatest(to_day("ingested_at"), F.lit(cut_over - timedelta(days=1))).alias(
            "load_date"
        ),
        F.when(before(cut_over), "backfill").otherwise("daily").alias("phase"),
    )

    def write_log(bronze: DataFrame, txn_id: TransactionId) -> None:
        if log_table.head().includes(txn_id):
            return
        # Use the batch's own session so the settings used for counting do not affect other jobs.
        silver = Table(bronze.sparkSession, silver_path)
        rejected_count = F.count(feed.rejection_cause()).alias("rejected")
        # Safe to collect: one row per day, regardless of load size.
        daily_loads = (
            bronze.groupBy(*group_columns)
            .agg(F.count("*").alias("rows_read"), rejected_count)
            .toArrow()
        )
        read_counts = spark.createDataFrame(daily_loads)
        if len(daily_loads) == 1 and silver.last_change_types() == {INSERT}:
            counts = read_counts.withColumn(
                "inserted", F.lit(silver.count_last_changes()).cast("bigint")
            )
        else:
            inserted = with_change_sign(silver.last_changes(), feed.key).select(
                *group_columns, F.col("sign").alias("inserted")
            )
            counts = (
                union_by_name([read_counts, inserted])
                .groupBy("load_date", "phase")
                .agg(*_totals(_LOAD_COUNTS))
            )
        log_table.merge(
            counts, MergeRule(assign=increment_assignments(_LOAD_COUNTS)), txn_id
        )

    return write_log


def load_history(load_log: DataFrame) -> DataFrame:
    """Add the number of dropped duplicates and the cumulative table row count to the daily load log."""
    duplicates = F.col("rows_read") - F.col("rejected") - F.col("inserted")
    table_rows = F.sum("inserted").over(Window.orderBy("load_date"))
    return load_log.withColumns({"duplicates": duplicates, "table_rows": table_rows})


def _totals(columns: Sequence[str]) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in columns]
