"""Readers that accept either a stored table or plain Parquet, so that a job can start from any layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.changes import (
    CHANGE_TYPES,
    FEED_COLUMNS,
    INSERT,
    has_change_type,
)
from tillhouse.sources import storage
from tillhouse.sources.tables import Table

# By default Spark ignores new files that are more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def _source_options(max_bytes: int | None) -> dict[str, str]:
    return {
        "maxFileAge": UNLIMITED_FILE_AGE,
        **({"maxBytesPerTrigger": str(max_bytes)} if max_bytes else {}),
    }


def _stream_parquet(spark: SparkSession, path: str, max_bytes: int | None) -> DataFrame:
    reader = spark.readStream.schema(spark.read.parquet(path).schema).options(
        **_source_options(max_bytes)
    )
    if storage.is_folder(spark, path):
        return reader.parquet(path)
    # The streaming file source requires a folder or a glob, so use a glob that matches only this file.
    folder, separator, name = path.rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{name}}}")


def stream_rows(
    spark: SparkSession, path: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the rows appended at ``path``. ``max_bytes`` limits the input size of each micro-batch."""
    table = Table(spark, path)
    if table.exists():
        return table.stream_changes([INSERT], **_source_options(max_bytes)).drop(
            *FEED_COLUMNS
        )
    return _stream_parquet(spark, path, max_bytes)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read the change feed at ``path`` from either a table or a Parquet export."""
    table = Table(spark, path)
    return table.read_changes() if table.exists() else spark.read.parquet(path)


def stream_changes(
    spark: SparkSession,
    path: str,
    change_types: Sequence[str] = CHANGE_TYPES,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream changes of the given types from ``path``, starting at the first version."""
    table = Table(spark, path)
    if table.exists():
        return table.stream_changes(change_types, **_source_options(max_bytes))
    return _stream_parquet(spark, path, max_bytes).filter(
        has_change_type(*change_types)
    )
