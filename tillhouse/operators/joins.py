"""Skew-resistant joins that avoid sending all rows of a hot key, such as the guest account, to one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.dedup import keep_last, all_not_null

HOT_KEY_FRACTION = 0.001
TIME_BUCKETS = 32


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join using null-safe equality. The join columns appear once in the result."""
    renamed = right.withColumnsRenamed({name: f"_right_{name}" for name in on})
    condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"_right_{name}")) for name in on)
    )
    return left.join(renamed, condition, how).drop(*(f"_right_{name}" for name in on))


class KeyBounds(NamedTuple):
    """The min/max bounds of a batch's key columns."""

    contains: Column
    """A literal range predicate. Applied to a larger table before a join, it lets Parquet skip whole row groups."""
    has_nulls: bool
    """Whether any key column contains a null. If not, joins need no null-safe comparison."""


def compute_key_bounds(rows: DataFrame, key: Sequence[str]) -> KeyBounds:
    """Compute the range of each key column in a single pass."""
    bound_exprs = (
        f"struct(string(min(`{name}`)), string(max(`{name}`)), any(`{name}` IS NULL))"
        for name in key
    )
    bounds = rows.selectExpr(*bound_exprs).first()
    dtypes = dict(rows.dtypes)

    def within_bounds(
        name: str, low: str | None, high: str | None, has_null: bool | None
    ) -> Column:
        in_range = F.col(name).between(
            F.lit(low).cast(dtypes[name]), F.lit(high).cast(dtypes[name])
        )
        return in_range | F.col(name).isNull() if has_null else in_range

    predicate = reduce(
        and_, (within_bounds(name, *bound) for name, bound in zip(key, bounds))
    )
    return KeyBounds(predicate, any(has_null for _, _, has_null in bounds))


def isin_integers(expression: str, integers: Sequence[int]) -> Column:
    """Like ``isin``, but passes a long list to the JVM in one call instead of one call per value."""
    return F.expr(
        f"{expression} IN ({', '.join(f'{value:d}L' for value in integers)})"
        if integers
        else "false"
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, in bytes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a dimension that has few rows per key.

    The dimension is broadcast if it is small enough. Otherwise hot keys are detected in ``rows`` and salted.
    If ``rows`` is expensive to compute, pass its stored source table as ``key_source`` to scan that instead.
    """
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), list(on), how)
    keys = rows if key_source is None else _align_key_types(rows, key_source, on)
    return salted_join(rows, dimension, on, hot_keys(keys, on), how)


def key_hash(on: Sequence[str]) -> str:
    """Build SQL that hashes a key, even a composite or nullable one, to a single integer used to identify hot keys."""
    return f"xxhash64({', '.join(f'`{name}`' for name in on)})"


def hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of keys with over ``HOT_KEY_FRACTION`` of the rows (fewer than ``1 / HOT_KEY_FRACTION`` keys).

    A frequent-items sketch finds candidates and an exact count confirms them; neither shuffles the input rows.
    """
    keys = rows.selectExpr(f"{key_hash(on)} AS key")
    is_candidate = isin_integers(
        "key", keys.stat.freqItems(["key"], HOT_KEY_FRACTION).first()[0]
    )
    counts = dict(keys.groupBy(F.when(is_candidate, F.col("key"))).count().collect())
    threshold = max(HOT_KEY_FRACTION * sum(counts.values()), 1)
    return sorted(
        key for key, count in counts.items() if key is not None and count > threshold
    )


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    hot_hashes: Sequence[int],
    how: str,
) -> DataFrame:
    """Join with hot keys salted across shuffle partitions and their dimension rows replicated for every salt."""
    if not hot_hashes:
        return rows.join(dimension, list(on), how)
    is_hot = isin_integers(key_hash(on), hot_hashes)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Use a deterministic salt so that a retried task sends each row to the same partition.
    integer_cols = (name for name, dtype in rows.dtypes if dtype in ("int", "bigint"))
    salted = rows.withColumn(
        "_salt",
        F.when(
            is_hot, F.pmod(F.hash(F.spark_partition_id(), *integer_cols), num_salts)
        ).otherwise(0),
    )
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    replicated = _align_key_types(rows, dimension, on).withColumn("_salt", all_salts)
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _align_key_types(
    reference: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Cast the join keys to their types in ``reference``, since equal keys need matching types to hash the same."""
    return rows.withColumns(
        {name: F.col(name).try_cast(reference.schema[name].dataType) for name in on}
    )


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    time_col: str,
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add to each event the ``value_cols`` of its key's latest version effective at or before ``time_col``.

    ``order`` lists the valid-from column, then any tie-breakers. History is split into ``TIME_BUCKETS``
    ranges with similar version counts, allowing an equi-join on key and time bucket. Each event is compared
    only with the versions in its bucket, and events are never sorted or grouped by key.
    """
    valid_from_col = order[0]
    history = keep_last(
        versions.filter(all_not_null(*on, valid_from_col)), [*on, valid_from_col], order
    ).select(*on, valid_from_col, *value_cols)
    quantiles = F.percentile_approx(
        valid_from_col, [step / TIME_BUCKETS for step in range(1, TIME_BUCKETS)]
    ).cast("array<string>")
    boundaries = set(versions.agg(quantiles).first()[0] or [])
    time_type = versions.schema[valid_from_col].dataType.simpleString()

    def bucketize(column: str) -> Column:
        return reduce(
            add,
            (
                F.expr(f"int(`{column}` >= CAST('{boundary}' AS {time_type}))")
                for boundary in boundaries
            ),
            F.lit(0),
        )

    # A placeholder version with a null start time covers the period before each key's first real version.
    timeline = union_by_name(
        [history, history.select(*on).distinct()]
    ).withColumnRenamed(valid_from_col, "_since")
    intervals = timeline.withColumn(
        "_until", F.lead("_since").over(Window.partitionBy(*on).orderBy("_since"))
    )
    buckets = F.sequence(
        F.coalesce(bucketize("_since"), F.lit(0)),
        F.coalesce(bucketize("_until"), F.lit(len(boundaries))),
    )
    bucketed_events = events.withColumn(
        "_era", F.coalesce(bucketize(time_col), F.lit(0))
    )
    has_started = F.col("_since").isNull() | (F.col("_since") <= F.col(time_col))
    has_ended = F.coalesce(F.col("_until") <= F.col(time_col), F.lit(False))
    joined = lookup_join(
        bucketed_events, intervals.withColumn("_era", F.explode(buckets)), [*on, "_era"]
    )
    return joined.filter(has_started & ~has_ended).select(*events.columns, *value_cols)
