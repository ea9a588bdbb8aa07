"""Customer lifetime totals, maintained incrementally from the change feed of the silver order lines.

The number of customers is unbounded, so the target table holds the state. Each batch is pre-aggregated by order
and then by customer before the merge, which avoids data skew from the guest account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import ORDER_ITEMS
from tillhouse.facts.order_items import PRICING_COLUMNS, with_amounts
from tillhouse.operators.changes import with_change_sign, signed_total
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.joins import join_null_safe, compute_key_bounds, lookup_join
from tillhouse.operators.merge import MergeRule, increment_assignments, struct_sql
from tillhouse.reports.columns import currency
from tillhouse.sources import storage
from tillhouse.sources.readers import stream_changes
from tillhouse.sources.tables import TransactionId, Table
from tillhouse.streaming.runner import process_available_batches

CUSTOMER_TOTALS_INPUT_COLUMNS = (
    "order_id",
    "order_ts",
    "customer_id",
    "unit_price_currency",
    *PRICING_COLUMNS,
)

_CUSTOMER_KEY = ("customer_id", "currency")
_ORDER_KEY = ("order_id", *_CUSTOMER_KEY)
_COUNTER_COLUMNS = ("line_count", "order_count", "spend")
_LAST_ORDER_COLUMNS = ("last_order_ts", "last_order_id")
_LATEST_ORDER_EXPR = f"greatest({struct_sql('stored', _LAST_ORDER_COLUMNS)}, {struct_sql('new', _LAST_ORDER_COLUMNS)})"
_NO_LINES_CONDITION = "merged.line_count = 0"

_INCREMENT_TOTALS_RULE = MergeRule(
    assign={
        **increment_assignments(_COUNTER_COLUMNS),
        "first_order_ts": "least(stored.first_order_ts, new.first_order_ts)",
        **{name: f"{_LATEST_ORDER_EXPR}.{name}" for name in _LAST_ORDER_COLUMNS},
    },
    delete_if=_NO_LINES_CONDITION,
)
_REPLACE_TIMESTAMPS_RULE = MergeRule(
    assign={name: f"stored.{name}" for name in _COUNTER_COLUMNS},
    delete_if=_NO_LINES_CONDITION,
)


def maintain_customer_totals(
    spark: SparkSession, silver_path: str, table_path: str, checkpoint: str
) -> Table:
    """Maintain lifetime line count, order count, spend and first and latest purchase by customer and currency.

    Each batch appends per-order line counts to a state table, so an order spanning several batches counts once.
    Counts and spend can be retracted when a silver line is updated or deleted, but min and max timestamps cannot,
    so these are recomputed from silver for the few affected customers.
    """
    silver = Table(spark, silver_path)
    totals = Table(spark, table_path, _CUSTOMER_KEY, key_ranges=True)
    order_line_counts = Table(spark, f"{table_path}/order_tallies", _ORDER_KEY)

    def merge_batch(changes: DataFrame, txn_id: TransactionId) -> None:
        with storage.caching() as cache:
            order_deltas = cache(_aggregate_order_deltas(changes))
            totals.merge(
                _aggregate_customer_deltas(
                    _add_previous_line_count(order_deltas, order_line_counts)
                ),
                _INCREMENT_TOTALS_RULE,
                txn_id,
            )
            order_line_counts.append(
                order_deltas.select(*_ORDER_KEY, "line_count"), txn_id
            )
            affected_customers = order_deltas.filter("is_revised").select("customer_id")
            if not affected_customers.isEmpty():
                totals.merge(
                    _recompute_purchase_timestamps(
                        silver.read(), affected_customers.distinct()
                    ),
                    _REPLACE_TIMESTAMPS_RULE,
                )

    changes = with_change_sign(
        stream_changes(spark, silver_path), ORDER_ITEMS.key
    ).filter(all_not_null("customer_id"))
    process_available_batches(
        changes.select("sign", *CUSTOMER_TOTALS_INPUT_COLUMNS),
        checkpoint,
        merge_batch,
        totals,
    )
    return totals


def _aggregate_order_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate signed order lines into per-order deltas."""
    lines_by_order = with_amounts(changes).groupBy(
        "order_id", "customer_id", currency()
    )
    return lines_by_order.agg(
        F.sum("sign").alias("line_count"),
        signed_total("net_amount").alias("spend"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.bool_or(F.col("sign") < 0).alias("is_revised"),
    )


def _add_previous_line_count(
    order_deltas: DataFrame, order_line_counts: Table
) -> DataFrame:
    """Add ``lines_before``, each order's line count before this batch."""
    if order_line_counts.is_empty():
        return order_deltas.withColumn("lines_before", F.lit(0))
    candidates = order_line_counts.read().filter(
        compute_key_bounds(order_deltas, ["order_id"]).contains
    )
    previous_counts = candidates.groupBy(*_ORDER_KEY).agg(
        F.sum("line_count").alias("lines_before")
    )
    return join_null_safe(order_deltas, previous_counts, _ORDER_KEY, "left").fillna(
        {"lines_before": 0}
    )


def _aggregate_customer_deltas(order_deltas: DataFrame) -> DataFrame:
    """Aggregate order deltas by customer and currency. An order is counted while it has at least one line."""
    order_count_delta = F.expr(
        "int(lines_before + line_count > 0) - int(lines_before > 0)"
    )
    latest_order = F.max(
        F.when(all_not_null("last_order_ts"), F.struct("last_order_ts", "order_id"))
    )
    return order_deltas.groupBy(*_CUSTOMER_KEY).agg(
        F.sum("line_count").alias("line_count"),
        F.sum(order_count_delta).alias("order_count"),
        F.sum("spend").alias("spend"),
        F.min("first_order_ts").alias("first_order_ts"),
        latest_order["last_order_ts"].alias("last_order_ts"),
        latest_order["order_id"].alias("last_order_id"),
    )


def _recompute_purchase_timestamps(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Recompute the first and latest purchase for ``customers``, returning totals rows with zero counter deltas."""
    customer_lines = lookup_join(
        lines.select(*CUSTOMER_TOTALS_INPUT_COLUMNS),
        customers,
        ["customer_id"],
        "inner",
    )
    return _aggregate_customer_deltas(
        _aggregate_order_deltas(customer_lines.withColumn("sign", F.lit(0))).withColumn(
            "lines_before", F.lit(0)
        )
    )
