"""Grouping with a fixed target row count per task, regardless of table size.

Spark sizes shuffle partitions by compressed bytes and never creates more than ``spark.sql.shuffle.partitions``.
With narrow rows and high-cardinality keys, a single task ends up sorting or hashing many millions of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    estimated_bytes,
    isin_integers,
    key_hash,
    union_by_name,
)

ROWS_PER_TASK = 1_000_000
# Inputs up to this estimated size use Spark's default partitioning.
SMALL_BYTES = 8 << 20
_SAMPLED_ROWS_PER_TASK = 100


def reduce_per_key(
    rows: DataFrame,
    key: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Compute ``reduce_fn(rows)`` in partitions of about ``ROWS_PER_TASK`` rows.

    ``reduce_fn`` must process each key independently. Hot keys, which would fill at least half a partition, are passed
    to it separately without repartitioning, so its partial aggregation or limit reduces them before the shuffle.

    The partition count and hot keys are estimated from a sample, which does not affect the result. If ``rows`` is
    expensive to compute, pass its stored source as ``key_source`` to sample that instead.
    """
    source = rows if key_source is None else key_source
    if estimated_bytes(source) <= SMALL_BYTES:
        return reduce_fn(rows)
    keys = source.select(
        *(F.col(name).try_cast(rows.schema[name].dataType).alias(name) for name in key)
    )
    row_count, hot_hashes = _estimate_rows_and_hot_keys(keys)
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    is_hot = isin_integers(key_hash(key), hot_hashes)
    non_hot_result = reduce_fn(rows.filter(~is_hot).repartition(num_partitions, *key))
    return (
        union_by_name([non_hot_result, reduce_fn(rows.filter(is_hot))])
        if hot_hashes
        else non_hot_result
    )


def _estimate_rows_and_hot_keys(keys: DataFrame) -> tuple[float, list[int]]:
    """Return the estimated row count and the hashes of the hot keys (at most two per task)."""
    fraction = min(_SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK, 1.0)
    hashes = keys.sample(fraction=fraction, seed=0).selectExpr(
        f"{key_hash(keys.columns)} AS key"
    )
    key_counts = hashes.groupBy("key").agg((F.count("*") / fraction).alias("size"))
    hot_key = F.when(F.col("size") >= ROWS_PER_TASK / 2, F.col("key"))
    row_count, hot_hashes = key_counts.agg(
        F.sum("size"), F.collect_list(hot_key)
    ).first()
    return row_count or 0, sorted(hot_hashes)
