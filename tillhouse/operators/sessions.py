"""Sessionization and inactivity gap detection per key.

Both operators pre-aggregate each key's events into time buckets as wide as the gap, since a session cannot break
within a bucket. The size of a key's window partition is then bounded by the time range, not the event count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.storage import materialize


def _time_bucket(time_col: str, gap: timedelta) -> Column:
    return F.window(time_col, f"{gap // timedelta(microseconds=1)} microseconds")[
        "start"
    ].alias("_slot")


def _is_session_start(
    key: Sequence[str], first_event_time: Column, gap: timedelta
) -> Column:
    previous_event_time = F.lag("_last").over(Window.partitionBy(*key).orderBy("_slot"))
    return F.coalesce(first_event_time > previous_event_time + F.lit(gap), F.lit(True))


def sessionize(
    events: DataFrame, key: Sequence[str], time_col: str, gap: timedelta, distinct: str
) -> DataFrame:
    """Group each key's consecutive events that are at most ``gap`` apart into sessions.

    Each has ``session_start``, ``session_end``, ``event_count`` and the ``distinct_count`` of the ``distinct`` column.
    """
    time_bounds = F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    partial_aggs = materialize(
        events.groupBy(*key, _time_bucket(time_col, gap), distinct).agg(
            *time_bounds, F.count("*").alias("_events")
        )
    )
    buckets = partial_aggs.groupBy(*key, "_slot").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    marked_buckets = buckets.withColumn(
        "_opening",
        F.when(_is_session_start(key, F.col("_first"), gap), F.col("_first")),
    )
    session_start = F.max("_opening").over(Window.partitionBy(*key).orderBy("_slot"))
    return (
        lookup_join(
            partial_aggs,
            marked_buckets.select(*key, "_slot", session_start.alias("session_start")),
            [*key, "_slot"],
            "inner",
        )
        .groupBy(*key, "session_start")
        .agg(
            F.max("_last").alias("session_end"),
            F.sum("_events").alias("event_count"),
            F.count_distinct(distinct).alias("distinct_count"),
        )
    )


def find_events_after_gap(
    events: DataFrame, key: Sequence[str], order: Sequence[str], gap: timedelta
) -> DataFrame:
    """Return the key and ``order`` columns of events that occur more than ``gap`` after the key's previous event.

    ``order`` lists the event time column, then any tie-breakers. A key's first event is always included.
    """
    time_col = order[0]
    buckets = events.groupBy(*key, _time_bucket(time_col, gap)).agg(
        F.min(F.struct(*order)).alias("_first"), F.max(time_col).alias("_last")
    )
    session_starts = buckets.withColumn(
        "_opens", _is_session_start(key, F.col("_first")[time_col], gap)
    ).filter("_opens")
    return session_starts.select(*key, "_first.*")
