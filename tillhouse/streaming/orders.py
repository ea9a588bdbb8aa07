"""Streaming order jobs: customer sessionization, return matching and unshipped order alerts.

Either side of a join may arrive months late, so no watermark could safely evict state. These jobs join against
stored tables, pruned by key and time range, instead of holding all history in a state store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import ORDER_ITEMS, RETURNS, SHIPMENTS, Feed
from tillhouse.facts.returns import RETURN_WINDOW_DAYS
from tillhouse.functions.dates import to_day, timestamp_literal
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.joins import compute_key_bounds, lookup_join, union_by_name
from tillhouse.operators.merge import (
    INSERT_ONLY,
    MergeRule,
    keep_min_by,
    update_if_changed,
)
from tillhouse.operators.sessions import sessionize
from tillhouse.sources import storage
from tillhouse.sources.readers import stream_changes, stream_rows
from tillhouse.sources.tables import MONTH, TransactionId, Table
from tillhouse.streaming.runner import process_available_batches

SESSION_GAP = timedelta(minutes=30)
SHIPPING_DEADLINE = timedelta(days=7)
SESSION_INPUT_COLUMNS = ("order_id", "customer_id", "order_ts")
RETURN_MATCH_INPUT_COLUMNS = (
    "order_id",
    "item_seq",
    "product_id",
    "customer_id",
    "order_ts",
)
_CLOCK = "clock"
_EVENT_COLUMNS = ("order_id", "product_id", "return_ts")


def maintain_sessions(
    spark: SparkSession,
    silver_path: str,
    table_path: str,
    checkpoint: str,
    gap: timedelta = SESSION_GAP,
) -> Table:
    """Incrementally maintain customer sessions: sequences of order lines at most ``gap`` apart.

    Customers with new lines are re-sessionized from their earliest affected session, so a late-arriving line
    can extend or merge existing sessions. Obsolete sessions are deleted.
    """
    silver = Table(spark, silver_path)
    sessions = Table(
        spark, table_path, ["customer_id", "session_start"], month_of="session_end"
    )
    has_changed = update_if_changed(
        ["session_end", "line_count", "order_count"]
    ).update_if
    merge_rule = MergeRule(update_if=has_changed, delete_if="merged.line_count IS NULL")

    def build_sessions(lines: DataFrame) -> DataFrame:
        valid_lines = lines.filter(all_not_null("customer_id", "order_ts"))
        sessionized = sessionize(
            valid_lines, ["customer_id"], "order_ts", gap, distinct="order_id"
        )
        return sessionized.withColumnsRenamed(
            {"event_count": "line_count", "distinct_count": "order_count"}
        )

    def get_earliest_start(customers: DataFrame) -> Column:
        return timestamp_literal(
            customers.agg(F.min("since").cast("string")).first()[0]
        )

    def update_sessions(changes: DataFrame, txn_id: TransactionId) -> None:
        if not sessions.exists():
            sessions.merge(build_sessions(silver.read()), merge_rule, txn_id)
            return
        # Find the existing sessions that the changed lines could affect.
        changed_customers = storage.materialize(
            changes.groupBy("customer_id").agg(F.min("order_ts").alias("since"))
        )
        first_month = F.trunc(
            (get_earliest_start(changed_customers) - F.lit(gap)).cast("date"), "month"
        )
        candidate_sessions = sessions.read(with_month=True).filter(
            F.col(MONTH) >= first_month
        )
        affected_sessions = candidate_sessions.join(
            changed_customers, "customer_id"
        ).filter(F.col("session_end") >= F.col("since") - F.lit(gap))
        # Recompute each customer's sessions from their earliest changed line or affected session.
        start_times = union_by_name(
            [
                changed_customers,
                affected_sessions.select(
                    "customer_id", F.col("session_start").alias("since")
                ),
            ]
        )
        recompute_starts = storage.materialize(
            start_times.groupBy("customer_id").agg(F.min("since").alias("since"))
        )
        recent_lines = (
            silver.read()
            .filter(F.col("order_ts") >= get_earliest_start(recompute_starts))
            .select(*SESSION_INPUT_COLUMNS)
        )
        recomputed_sessions = build_sessions(
            lookup_join(
                recent_lines, recompute_starts, ["customer_id"], "inner"
            ).filter("order_ts >= since")
        )
        # The full outer join gives obsolete sessions null counts, which the merge rule treats as a delete.
        sessions.merge(
            recomputed_sessions.join(
                affected_sessions.select(*sessions.key), list(sessions.key), "full"
            ),
            merge_rule,
            txn_id,
        )

    changes = stream_changes(spark, silver_path).select("customer_id", "order_ts")
    process_available_batches(
        changes.filter(all_not_null(*changes.columns)),
        checkpoint,
        update_sessions,
        sessions,
    )
    return sessions


def match_returns_within_policy(
    lines: DataFrame, return_events: DataFrame, policy_days: int = RETURN_WINDOW_DAYS
) -> DataFrame:
    """Join order lines to returns of the same order and product made within ``policy_days`` of the order.

    The join key includes a date bucket of ``policy_days + 1`` days, and each return is exploded into the buckets
    its lookback window overlaps. This avoids a Cartesian product for orders with many lines and returns.
    """

    def to_date_bucket(day: Column) -> Column:
        return F.floor(F.unix_date(day) / (policy_days + 1))

    return_day = to_day("return_ts")
    order_day = to_day("order_ts")
    candidate_buckets = F.explode(
        F.sequence(
            to_date_bucket(F.date_sub(return_day, policy_days)),
            to_date_bucket(return_day),
        )
    )
    bucketed_lines = lines.select(
        *RETURN_MATCH_INPUT_COLUMNS, to_date_bucket(order_day).alias("period")
    )
    bucketed_returns = return_events.select(
        *_EVENT_COLUMNS, candidate_buckets.alias("period")
    )
    return (
        lookup_join(
            bucketed_lines,
            bucketed_returns,
            ["order_id", "product_id", "period"],
            "inner",
        )
        .withColumn("return_days", F.datediff(return_day, order_day))
        .filter(F.col("return_days").between(0, policy_days))
        .select(
            "order_id",
            "item_seq",
            "return_ts",
            "product_id",
            "customer_id",
            "order_ts",
            "return_days",
        )
    )


def match_returns(
    spark: SparkSession,
    silver_lines_path: str,
    bronze_returns_path: str,
    table_path: str,
    checkpoint: str,
    policy_days: int = RETURN_WINDOW_DAYS,
) -> Table:
    """Record each order line and return match within the policy window once, regardless of arrival order.

    A match is deleted only if an update to its silver order line invalidates it.
    """
    silver = Table(spark, silver_lines_path)
    line_key = list(ORDER_ITEMS.key)
    matches = Table(spark, table_path, [*line_key, "return_ts"], change_feed=True)
    seen_returns = Table(spark, f"{table_path}/returns_seen", _EVENT_COLUMNS)
    has_changed = update_if_changed(RETURN_MATCH_INPUT_COLUMNS).update_if
    merge_rule = MergeRule(
        update_if=has_changed, delete_if="merged.return_days IS NULL"
    )

    def rematch_changed_lines(
        changed_keys: DataFrame, batch_matches: DataFrame
    ) -> DataFrame:
        """Add the changed lines' matches with earlier returns; flag stale matches with a null ``return_days``."""
        in_key_range = compute_key_bounds(changed_keys, ["order_id"]).contains
        lines = (
            silver.read().filter(in_key_range).join(changed_keys, line_key, "left_semi")
        )
        existing_matches = (
            matches.read()
            .filter(in_key_range)
            .join(changed_keys, line_key, "left_semi")
        )
        valid_matches = batch_matches.unionByName(
            match_returns_within_policy(
                lines, seen_returns.read().filter(in_key_range), policy_days
            )
        ).distinct()
        return valid_matches.join(
            existing_matches.select(*matches.key), list(matches.key), "full"
        )

    def update_matches(batch: DataFrame, txn_id: TransactionId) -> None:
        with storage.caching() as cache:
            return_events = cache(
                batch.filter(all_not_null("return_ts"))
                .select(*_EVENT_COLUMNS)
                .distinct()
            )
            lines = silver.read().filter(
                compute_key_bounds(return_events, ["order_id"]).contains
            )
            batch_matches = match_returns_within_policy(
                lines, return_events, policy_days
            )
            if seen_returns.exists():
                batch_matches = rematch_changed_lines(
                    cache(batch.filter(all_not_null(*line_key)).select(*line_key)),
                    batch_matches,
                )
            matches.merge(batch_matches, merge_rule, txn_id)
            seen_returns.merge(return_events, INSERT_ONLY, txn_id)

    lines = stream_changes(spark, silver_lines_path).select(*line_key)
    return_events = RETURNS.accepted(stream_rows(spark, bronze_returns_path)).filter(
        all_not_null("product_id")
    )
    process_available_batches(
        union_by_name([lines, return_events.select(*_EVENT_COLUMNS)]),
        checkpoint,
        update_matches,
        matches,
    )
    return matches


def alert_unshipped(
    spark: SparkSession,
    bronze_lines_path: str,
    bronze_shipments_path: str,
    table_path: str,
    checkpoint: str,
    deadline: timedelta = SHIPPING_DEADLINE,
    complete: bool = False,
) -> Table:
    """Append an alert for each order with no shipment record within ``deadline`` of its first ingestion.

    Deadlines are checked against a watermark: the latest ingestion time of the slower feed, so skew between the
    feeds does not affect the result. Pass ``complete`` when both are fully loaded to advance the watermark to the
    latest ingestion time of either. Each batch checks only its own orders and those whose deadline has just passed.
    """
    alerts = Table(spark, table_path, ["order_id"], change_feed=True)
    first_arrivals = Table(spark, f"{table_path}/first_sightings", ["order_id", "feed"])
    feed_names = (ORDER_ITEMS.name, SHIPMENTS.name)

    def stream_arrivals(feed: Feed, path: str) -> DataFrame:
        order_id = F.when(all_not_null(*feed.key), F.col("order_id")).alias("order_id")
        return stream_rows(spark, path).select(
            order_id, F.lit(feed.name).alias("feed"), "ingested_at"
        )

    def emit_alerts(
        watermark: str | None,
        min_ingested_at: str | None = None,
        txn_id: TransactionId | None = None,
    ) -> None:
        previous_watermark = alerts.head().marks.get(_CLOCK)
        is_due = F.col("seen_at") < timestamp_literal(watermark) - F.lit(deadline)
        if previous_watermark:
            lower_bound = F.least(
                timestamp_literal(previous_watermark) - F.lit(deadline),
                timestamp_literal(min_ingested_at),
            )
            is_due &= F.col("seen_at") >= lower_bound
        due_orders = (
            first_arrivals.read()
            .filter((F.col("feed") == ORDER_ITEMS.name) & is_due)
            .select("order_id", F.col("seen_at").alias("first_seen_at"))
            .withColumn("deadline", F.col("first_seen_at") + F.lit(deadline))
        )
        shipped_orders = first_arrivals.read().filter(
            (F.col("feed") == SHIPMENTS.name)
            & compute_key_bounds(due_orders, ["order_id"]).contains
        )
        is_overdue = F.coalesce(F.col("seen_at") > F.col("deadline"), F.lit(True))
        overdue_orders = (
            due_orders.join(shipped_orders, "order_id", "left")
            .filter(is_overdue)
            .select(*due_orders.columns)
        )
        alerts.merge(overdue_orders, INSERT_ONLY, txn_id, {_CLOCK: watermark})

    def get_feed_watermarks() -> list[str | None]:
        watermarks = first_arrivals.head().marks
        return [watermarks.get(name) for name in feed_names]

    def process_batch(batch: DataFrame, txn_id: TransactionId) -> None:
        ingestion_times = [
            F.when(F.col("feed") == name, F.col("ingested_at")) for name in feed_names
        ]
        watermark_exprs = (
            F.greatest(F.max(ingested_at), timestamp_literal(watermark))
            for ingested_at, watermark in zip(ingestion_times, get_feed_watermarks())
        )
        min_ingested_at, *watermarks = batch.agg(
            *(
                expr.cast("string")
                for expr in (F.min(ingestion_times[0]), *watermark_exprs)
            )
        ).first()
        batch_arrivals = (
            batch.filter(all_not_null("order_id"))
            .groupBy(*first_arrivals.key)
            .agg(F.min("ingested_at").alias("seen_at"))
        )
        first_arrivals.merge(
            batch_arrivals,
            keep_min_by(["seen_at"]),
            txn_id,
            dict(zip(feed_names, watermarks)),
        )
        emit_alerts(
            min(watermarks) if all(watermarks) else None, min_ingested_at, txn_id
        )

    arrivals = union_by_name(
        [
            stream_arrivals(ORDER_ITEMS, bronze_lines_path),
            stream_arrivals(SHIPMENTS, bronze_shipments_path),
        ]
    )
    process_available_batches(arrivals, checkpoint, process_batch, alerts)
    max_watermark = max(filter(None, get_feed_watermarks()), default=None)
    if complete and max_watermark != alerts.head().marks.get(_CLOCK):
        emit_alerts(max_watermark)
    return alerts
