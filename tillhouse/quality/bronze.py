"""Bronze data quality checks: rescued fields, conversion failures, duplicates and dropped rows.

A replayed row is an exact duplicate with the same ``record_id``. Such duplicates count as a single *record*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.facts import ORDER_ITEMS, RETURNS, SHIPMENTS, Feed
from tillhouse.facts.feed import arrival_order
from tillhouse.functions.cleaning import (
    clean_quantity,
    digits_only_number,
    signed_decimal_number,
    trim_to_null,
)
from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.parsing import parse_date, parse_json_object, parse_timestamp
from tillhouse.operators.dedup import keep_last, all_not_null
from tillhouse.operators.grouping import reduce_per_key
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.sources.storage import materialize

_CONVERSIONS = {
    ORDER_ITEMS.name: {
        "quantity": clean_quantity,
        "unit_price": digits_only_number,
        "discount_pct": digits_only_number,
    },
    SHIPMENTS.name: {"order_dt": parse_date},
    RETURNS.name: {"order_dt": parse_date, "return_ts": parse_timestamp},
}


def profile_rescued_fields(bronze: DataFrame) -> DataFrame:
    """Return record counts, file counts and first and last ingestion times for each rescued field.

    Unparseable ``rescued_data`` is counted under a null field name.
    """
    records = bronze.filter(all_not_null("rescued_data")).select(
        "record_id", "rescued_data", "file_path", "ingested_at"
    )
    field_names = F.array_distinct(F.map_keys(parse_json_object(F.col("rescued_data"))))
    return (
        records.distinct()
        .withColumn(
            "field_name", F.explode(F.coalesce(field_names, F.array(F.lit(None))))
        )
        .groupBy("field_name")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("file_path").alias("file_count"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )


def profile_conversion_failures(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Count missing, failed and converted records for each string column that silver converts.

    Also reports the most frequent failing value. Raw values are aggregated first, so each distinct value is
    converted only once.
    """
    conversions = _CONVERSIONS[feed.name]
    records = bronze.select("record_id", *conversions).distinct()
    value_counts = (
        records.unpivot([], list(conversions), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    all_columns = bronze.sparkSession.range(1).select(
        F.explode(F.lit(list(conversions))).alias("column_name")
    )
    text, count = F.col("text"), F.col("count")
    is_missing = trim_to_null(text).isNull()
    is_converted = F.coalesce(
        *(
            F.when(F.col("column_name") == name, convert(text).isNotNull())
            for name, convert in conversions.items()
        )
    )
    is_failed = ~is_missing & ~is_converted
    return (
        union_by_name([value_counts, all_columns])
        .groupBy("column_name")
        .agg(
            sum_or_zero(count).alias("records"),
            sum_or_zero(F.when(is_missing, count)).alias("missing"),
            sum_or_zero(F.when(is_failed, count)).alias("failed"),
            sum_or_zero(F.when(is_converted, count)).alias("converted"),
            F.min(F.when(is_failed, F.struct(-count, text)))["text"].alias(
                "commonest_failure"
            ),
        )
    )


def find_distorted_prices(bronze_lines: DataFrame) -> DataFrame:
    """Find silver prices and discounts altered by digits-only cleaning stripping a decimal point or minus sign."""
    lines = ORDER_ITEMS.survivors(bronze_lines)
    raw_values = lines.unpivot(
        list(ORDER_ITEMS.key), ["unit_price", "discount_pct"], "column_name", "raw_text"
    )
    text = F.col("raw_text")
    return (
        raw_values.filter(text.contains(".") | text.contains("-"))
        .withColumns(
            {
                "digits_value": digits_only_number(text),
                "decimal_value": signed_decimal_number(text),
            }
        )
        .filter(~F.col("digits_value").eqNullSafe(F.col("decimal_value")))
    )


def classify_duplicates(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Classify each duplicate key as ``replayed``, ``resent`` or ``conflict``.

    A replayed key has copies of one record, a resent key has separate records with equal values, and a conflict
    has differing values. The few duplicate keys are found from the key columns alone; only their rows are then
    compared in full.
    """
    accepted = feed.accepted(bronze)
    duplicate_keys = materialize(
        accepted.groupBy(*feed.key).count().filter(F.col("count") > 1).drop("count")
    )
    value_cols = [name for name in feed.columns if name not in feed.key]
    arrival_key = F.struct(*dict.fromkeys([*arrival_order(accepted), "ingested_at"]))
    variants = (
        lookup_join(accepted, duplicate_keys, feed.key, "inner")
        .groupBy(*feed.key, *value_cols)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_distinct("record_id").alias("records"),
            F.min(arrival_key).alias("first"),
            F.max(arrival_key).alias("last"),
        )
    )
    earliest, latest = F.min("first"), F.max("last")
    duplicate_type = (
        F.when(F.count("*") > 1, "conflict")
        .when(F.sum("records") > 1, "resent")
        .otherwise("replayed")
    )
    return variants.groupBy(*feed.key).agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("records").alias("records"),
        F.count("*").alias("variants"),
        duplicate_type.alias("kind"),
        earliest["record_id"].alias("kept_record_id"),
        latest["record_id"].alias("last_record_id"),
        F.datediff(
            latest["ingested_at"].cast("date"), earliest["ingested_at"].cast("date")
        ).alias("days_apart"),
    )


def reconcile_row_counts(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Count the rows per source file that were replayed, rejected, superseded by another version or loaded to gold."""
    raw_rows = feed.with_key(bronze).select(
        "file_path", "record_id", all_not_null(*feed.key).alias("has_key")
    )
    records = reduce_per_key(
        raw_rows, ["record_id"], lambda df: df.groupBy(*df.columns).count(), bronze
    )
    deduplicated = feed.survivors(bronze).select("file_path", F.lit(True).alias("wins"))
    return (
        union_by_name([records, deduplicated])
        .groupBy("file_path")
        .agg(
            F.sum("count").alias("bronze_rows"),
            (F.sum("count") - F.count("record_id")).alias("replayed"),
            F.count_if(~F.col("has_key")).alias("rejected"),
            (F.count_if("has_key") - F.count("wins")).alias("superseded"),
            F.count("wins").alias("in_gold"),
        )
    )


def find_lost_returns(bronze_returns: DataFrame, returns: DataFrame) -> DataFrame:
    """Find return IDs missing from gold because deduplication kept another with the same order and timestamp."""
    returns_with_id = RETURNS.accepted(bronze_returns).filter(all_not_null("return_id"))
    latest = keep_last(returns_with_id, ["return_id"], arrival_order(returns_with_id))
    gold_returns = materialize(returns.select(*RETURNS.key, "return_id"))
    missing = latest.join(
        gold_returns.select("return_id").distinct(), "return_id", "left_anti"
    )
    return lookup_join(
        missing,
        gold_returns.withColumnRenamed("return_id", "kept_return_id"),
        RETURNS.key,
    ).select("return_id", *RETURNS.key, "product_id", "refund_amount", "kept_return_id")
