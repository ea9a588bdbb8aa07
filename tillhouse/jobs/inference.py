"""Infer a feed's schema from all of its landed files and persist it for later runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import map_values
from tillhouse.functions.parsing import parse_exact, parse_json_object
from tillhouse.operators.changes import FEED_COLUMNS
from tillhouse.operators.dedup import keep_first, all_not_null
from tillhouse.operators.joins import union_by_name
from tillhouse.sources.landing import csv_read_settings, read_landed
from tillhouse.sources.tables import Table
from tillhouse.streaming.bronze import LINEAGE_COLUMNS

SCHEMA_FIT_SCHEMA = "column_name string, column_type string, loaded_values bigint, rescued_values bigint"
# Candidate types, narrowest first, each mapped to the types whose values it can represent.
_CANDIDATE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "date": ["date"],
    "timestamp": ["timestamp"],
}
# Minimum fraction of files that must contain a header name for it to become a column.
MIN_FILE_SHARE = 0.5


def _classify_values(records: DataFrame) -> DataFrame:
    """Return the ``column_name`` and ``narrowest`` matching candidate type, if any, of each non-empty field."""
    text, as_bigint = F.col("text"), F.col("whole")
    # Failed casts are slow, so parse integers once as bigint and detect int with a range check.
    narrowest_type = (
        F.when(as_bigint.between(-(2**31), 2**31 - 1), "int")
        .when(as_bigint.isNotNull(), "bigint")
        .when(parse_exact(text, "double").isNotNull(), "double")
        .when(parse_exact(text, "date").isNotNull(), "date")
        .when(parse_exact(text, "timestamp_ntz").isNotNull(), "timestamp")
    )
    return (
        records.select(
            "feed", "header", F.posexplode("fields").alias("position", "text")
        )
        .filter(text != "")
        .withColumn("whole", parse_exact(text, "bigint"))
        .select(
            "feed",
            F.get("header", "position").alias("column_name"),
            narrowest_type.alias("narrowest"),
        )
    )


def infer_types(
    headers: DataFrame, records: DataFrame, min_percent: int = 95
) -> DataFrame:
    """For each feed and column, infer the narrowest type that fits at least ``min_percent`` of its non-empty values.

    ``headers`` has one row per file and is used to compute each column's ``mean_position`` and ``file_share``.
    """
    keys = ["feed", "column_name"]
    value_count = F.col("value_count")
    match_counts = (
        F.count_if(F.col("narrowest").isin(types)).alias(name)
        for name, types in _CANDIDATE_TYPES.items()
    )
    type_counts = (
        _classify_values(records)
        .groupBy(*keys)
        .agg(F.count("*").alias("value_count"), *match_counts)
    )
    columns = headers.select(
        "feed", F.posexplode("header").alias("position", "column_name")
    )
    columns = columns.groupBy(*keys).agg(
        F.avg("position").alias("mean_position"), F.count("*").alias("files")
    )
    files_by_feed = F.map_from_entries(F.collect_list(F.struct("feed", "count")))
    file_share = (
        F.col("files")
        / headers.groupBy("feed").count().agg(files_by_feed).scalar()[F.col("feed")]
    )

    def build_result(type_name: str, match_count: Column) -> Column:
        return F.struct(
            F.lit(type_name).alias("inferred_type"),
            (value_count - match_count).alias("misfit_count"),
        )

    candidates = (
        F.when(
            (value_count > 0) & (F.col(name) * 100 >= value_count * min_percent),
            build_result(name, F.col(name)),
        )
        for name in _CANDIDATE_TYPES
    )
    return (
        columns.join(type_counts, keys, "left")
        .fillna(0)
        .withColumn(
            "verdict", F.coalesce(*candidates, build_result("string", value_count))
        )
        .select(
            *keys,
            "value_count",
            "verdict.*",
            "mean_position",
            file_share.alias("file_share"),
        )
    )


def store_inferred_types(headers: DataFrame, records: DataFrame, path: str) -> Table:
    """Infer column types and persist them for later runs."""
    table = Table(headers.sparkSession, path, ["feed", "column_name"])
    table.overwrite(infer_types(headers, records))
    return table


def propose_columns(
    inferred_types: DataFrame, min_share: float = MIN_FILE_SHARE
) -> dict[str, str]:
    """Return one feed's inferred columns as a name-to-type mapping for ``ingest_files``, ordered by mean position.

    Excluded names go to the rescued data column: those in less than ``min_share`` of the files (such as the first
    record of a headerless file), invalid or reserved bronze column names, and all but the most common casing of a name.
    """
    lower_name = F.lower("column_name")
    is_valid_name = lower_name.rlike(r"\A[a-z][a-z0-9_]*\z") & ~lower_name.isin(
        *LINEAGE_COLUMNS, *FEED_COLUMNS
    )
    eligible = inferred_types.filter(is_valid_name & (F.col("file_share") >= min_share))
    deduplicated = keep_first(
        eligible.withColumn("name", lower_name),
        ["name"],
        [F.desc("value_count"), "column_name"],
    )
    column_type = map_values(
        F.col("inferred_type"), {"timestamp": "timestamp_ntz"}, F.col("inferred_type")
    )
    return dict(
        deduplicated.orderBy("mean_position", "column_name")
        .select("column_name", column_type)
        .collect()
    )


def get_or_infer_columns(
    spark: SparkSession, folder: str, schema_path: str
) -> dict[str, str]:
    """Return the schema of the feed in ``folder``, inferred by the first run that finds columns and reused after."""
    schema_table = Table(spark, schema_path)
    if schema_table.exists() and (columns := propose_columns(schema_table.read())):
        return columns
    with csv_read_settings(spark):
        return propose_columns(
            store_inferred_types(*read_landed(spark, folder), schema_path).read()
        )


def schema_fit(bronze: DataFrame) -> DataFrame:
    """Return each source column's bronze ``column_type``, if any, and its counts of loaded and rescued values."""
    dtypes = dict(bronze.drop(*LINEAGE_COLUMNS).dtypes)
    loaded_flags = bronze.select(*(all_not_null(name).alias(name) for name in dtypes))
    rescued_names = F.map_keys(parse_json_object(F.col("rescued_data")))
    rescued = bronze.filter(all_not_null("rescued_data")).select(
        F.explode(rescued_names).alias("column_name")
    )
    column_type = map_values(F.col("column_name"), dtypes, F.lit(None))
    return (
        union_by_name(
            [
                loaded_flags.unpivot([], list(dtypes), "column_name", "is_loaded"),
                rescued,
            ]
        )
        .groupBy("column_name")
        .agg(
            column_type.alias("column_type"),
            F.count_if("is_loaded").alias("loaded_values"),
            F.count_if(~all_not_null("is_loaded")).alias("rescued_values"),
        )
    )
