"""Read and replay the archive: a folder with one Parquet export per bronze table, change feed and master-data feed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_day, months_between, timestamp_literal

# Date on which ingestion switched from the historical backfill to daily incremental loads.
CUT_OVER = date(2025, 9, 1)
# Landing zone export: one row per file, with its feed, path, landing time and text.
LANDING_FILES = "landing_files"
# Carrier delivery confirmations: a shipment key and a timestamp.
DELIVERY_SCANS = "raw_delivery_scans"


def archive_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_archive(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(archive_path(data_dir, table))


def before(day: date, column: str = "ingested_at") -> Column:
    """Return a predicate matching timezone-naive timestamps before the start of ``day``."""
    return F.col(column) < timestamp_literal(day)


def split_at_cut_over(
    df: DataFrame, cut_over: date = CUT_OVER, column: str = "ingested_at"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those ingested before the cut-over and those ingested on or after it."""
    return df.filter(before(cut_over, column)), df.filter(~before(cut_over, column))


def split_history_and_months(
    df: DataFrame, cut_over: date = CUT_OVER, column: str = "ingested_at"
) -> list[DataFrame]:
    """Split rows into one batch before the cut-over, then one per calendar month up to the latest ingestion date."""
    last_day = df.agg(F.max(to_day(column))).first()[0]
    batch_starts = [
        max(month, cut_over) for month in months_between(cut_over, last_day or date.min)
    ]
    boundary_filters = [
        F.lit(False),
        *(before(start, column) for start in batch_starts),
        F.lit(True),
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(boundary_filters)
    ]


def append_batches(batches: Iterable[DataFrame], folder: str) -> Iterator[str]:
    """Append each batch to ``folder``, yielding the folder after each write so the caller can run its jobs."""
    for batch in batches:
        batch.write.mode("append").parquet(folder)
        yield folder


def replay(
    df: DataFrame, folder: str, cut_over: date = CUT_OVER, column: str = "ingested_at"
) -> Iterator[str]:
    """Replay archived rows into ``folder`` in two batches: the historical backfill, then the incremental data."""
    return append_batches(split_at_cut_over(df, cut_over, column), folder)
