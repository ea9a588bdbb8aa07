"""Schema drift detection for source file headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.facts import FEEDS
from tillhouse.functions.cleaning import map_values
from tillhouse.operators.dedup import all_not_null


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report added, missing and reordered columns for each distinct header of each known feed.

    ``files`` must have the file ledger's ``feed``, ``header`` and ``modified_at`` columns.
    """
    expected_cols = map_values(
        F.col("feed"), {feed.name: list(feed.columns) for feed in FEEDS}, F.lit(None)
    )
    headers = (
        files.filter(
            all_not_null("header") & F.col("feed").isin([feed.name for feed in FEEDS])
        )
        .groupBy("feed", F.array_join("header", ",").alias("header_text"))
        .agg(
            F.min("header").alias("names"),
            F.count("*").alias("file_count"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
    return headers.select(
        "feed",
        F.col("header_text").alias("header"),
        "file_count",
        "first_seen",
        "last_seen",
        F.sort_array(F.array_except("names", expected_cols)).alias("added_columns"),
        F.sort_array(F.array_except(expected_cols, "names")).alias("missing_columns"),
        (
            F.array_intersect("names", expected_cols)
            != F.array_intersect(expected_cols, "names")
        ).alias("reordered"),
    )
