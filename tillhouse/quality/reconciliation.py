"""Reconciliation and referential integrity checks across fact and dimension tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.facts import ORDER_ITEMS, RETURNS, SHIPMENTS, Feed
from tillhouse.model import GoldModel
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.grouping import reduce_per_key
from tillhouse.operators.joins import union_by_name
from tillhouse.reports.columns import order_id

# The parent table that each foreign key references.
_PARENT_TABLES = {
    "order_id": "fact_order_items",
    "product_id": "dim_products",
    "customer_id": "dim_customers",
    "category_code": "dim_categories",
    "brand_code": "dim_brands",
}
_FOREIGN_KEYS = (
    ("fact_order_items", "product_id"),
    ("fact_order_items", "customer_id"),
    ("fact_shipments", "order_id"),
    ("fact_returns", "order_id"),
    ("fact_returns", "product_id"),
    ("dim_products", "category_code"),
    ("dim_products", "brand_code"),
    ("dim_brands", "category_code"),
)


def reconcile_orders(
    lines: DataFrame,
    shipments: DataFrame,
    returns: DataFrame,
    sources: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return one status row per order found in any fact table, using a single aggregation over all three.

    If ``sources`` provides the facts' stored source rows, the aggregation is sized from those, which avoids
    computing the facts just for sizing.
    """
    combined = union_by_name(
        [
            lines.select(order_id(), "seq_no", "transaction_date"),
            shipments.select("order_id", "shipment_id", "order_dt"),
            returns.select("order_id", "return_ts", "order_dt"),
        ]
    )
    order_date = F.min("transaction_date")
    line_count = F.count("seq_no")
    shipment_count = F.count("shipment_id")
    return_count = F.count("return_ts")
    date_mismatch = (F.min("order_dt") != order_date) | (
        F.max("order_dt") != order_date
    )
    status = (
        F.when(line_count == 0, "no_order")
        .when((shipment_count == 0) & (return_count > 0), "returned_unshipped")
        .when(shipment_count == 0, "unshipped")
        .when(return_count > 0, "returned")
        .otherwise("shipped")
    )
    agg_exprs = (
        order_date.alias("order_date"),
        line_count.alias("line_count"),
        shipment_count.alias("shipment_count"),
        return_count.alias("return_count"),
        F.min("return_ts").alias("first_return_ts"),
        F.coalesce(date_mismatch, F.lit(False)).alias("date_mismatch"),
        status.alias("status"),
    )
    ids = [
        df.withColumnRenamed("transaction_id", "order_id").select("order_id")
        for df in sources or [combined]
    ]
    return reduce_per_key(
        combined,
        ["order_id"],
        lambda df: df.groupBy("order_id").agg(*agg_exprs),
        union_by_name(ids),
    )


def reconcile_refunds(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compare the refunded amount with the paid amount for each returned order and product."""

    def build_aggs(amount_col: str, count_alias: str, sum_alias: str) -> list[Column]:
        return [
            F.count("*").alias(count_alias),
            F.sum(amount_col).alias(sum_alias),
            F.every(all_not_null(amount_col)).alias(f"all_{sum_alias}"),
        ]

    paid = lines.groupBy(order_id(), "product_id").agg(
        *build_aggs("net_amount", "line_count", "paid")
    )
    refunded = returns.groupBy("order_id", "product_id").agg(
        *build_aggs("refund_amount", "return_count", "refunded")
    )
    status = (
        F.when(F.col("line_count") == 0, "no_line")
        .when(~(F.col("all_paid") & F.col("all_refunded")), "unknown")
        .when(F.col("refunded") > F.col("paid"), "over")
        .when(F.col("refunded") == F.col("paid"), "full")
        .otherwise("partial")
    )
    return (
        refunded.join(paid, ["order_id", "product_id"], "left")
        .fillna({"line_count": 0})
        .select(
            "order_id",
            "product_id",
            "return_count",
            "line_count",
            "refunded",
            "paid",
            status.alias("status"),
        )
    )


def check_foreign_keys(model: GoldModel) -> DataFrame:
    """Count child rows, nulls, orphan rows and distinct orphan keys for each foreign key in the gold model.

    Each table is reduced to one row per key value. Hot keys are pre-aggregated before the shuffle to avoid skew.
    """
    facts = {
        "fact_order_items": ORDER_ITEMS,
        "fact_shipments": SHIPMENTS,
        "fact_returns": RETURNS,
    }
    dimensions = {
        "dim_products": model.products,
        "dim_brands": model.brands,
        "dim_categories": model.categories,
        "dim_customers": model.customers,
    }
    fk_cols = ["child", "key_column"]
    key_cols = ["value", "key_column"]

    def unpivot_keys(name: str, table: DataFrame) -> DataFrame:
        parent_keys = [key for key, parent in _PARENT_TABLES.items() if parent == name]
        keys = [*parent_keys, *(key for child, key in _FOREIGN_KEYS if child == name)]
        stack_args = ", ".join(
            f"'{key}', string({key}), {key in parent_keys}" for key in keys
        )
        stack_expr = (
            f"stack({len(keys)}, {stack_args}) AS (key_column, value, is_parent)"
        )
        return table.withColumnRenamed("transaction_id", "order_id").selectExpr(
            f"'{name}' AS child", stack_expr
        )

    def unpivot_all_keys(load_feed: Callable[[Feed], DataFrame]) -> DataFrame:
        tables = {name: load_feed(feed) for name, feed in facts.items()} | dimensions
        return union_by_name(
            [unpivot_keys(name, table) for name, table in tables.items()]
        )

    def count_values(df: DataFrame) -> DataFrame:
        exists_in_parent = F.bool_or("is_parent").over(Window.partitionBy(*key_cols))
        return (
            df.groupBy(*fk_cols, "value", "is_parent")
            .count()
            .withColumn("is_known", exists_in_parent)
        )

    value_counts = reduce_per_key(
        unpivot_all_keys(model.fact),
        key_cols,
        count_values,
        unpivot_all_keys(model.stored),
    )
    is_orphan = all_not_null("value") & ~F.col("is_known")
    counts = value_counts.groupBy(*fk_cols).agg(
        F.sum("count").alias("child_rows"),
        F.sum(F.when(~all_not_null("value"), F.col("count"))).alias("null_rows"),
        F.sum(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
    checks = F.array(
        *(F.struct(F.lit(child), F.lit(key)) for child, key in _FOREIGN_KEYS)
    )
    return (
        value_counts.sparkSession.range(1)
        .select(F.inline(checks))
        .toDF(*fk_cols)
        .join(counts, fk_cols, "left")
        .fillna(0)
    )
