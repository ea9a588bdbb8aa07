"""Deduplication by key.

Spark plans a rank-1 window filter as a partial limit before the shuffle, so a key with millions of duplicates
shuffles only one row per input task and does not skew any partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """True where none of the columns is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def top_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_col``."""
    window = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {limit}"
    )


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order``."""
    return top_per_key(rows, key, order, 1, "_rank").drop("_rank")


def keep_last(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the last row by ``order``. Nulls sort lowest."""
    return keep_first(rows, key, [F.desc_nulls_last(column) for column in order])
