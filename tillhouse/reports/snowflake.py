"""Denormalized views that join a fact table to its dimensions without dropping or duplicating fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.dimensions import calendar_attributes
from tillhouse.facts import ORDER_ITEMS, RETURNS
from tillhouse.model import GoldModel
from tillhouse.operators.dedup import keep_first, all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.reports.columns import (
    order_id,
    with_brand_name,
    with_category_name,
    with_country,
    with_product,
)
from tillhouse.sources.storage import materialize


def denormalize_products(model: GoldModel) -> DataFrame:
    """Add brand and direct category names to products, so a fact table needs one join instead of three."""
    return with_category_name(
        with_brand_name(model.products, model.brands), model.categories
    )


def order_lines_view(model: GoldModel) -> DataFrame:
    """Enrich order lines with product, brand, product category, customer country and calendar attributes."""
    fact_cols = ["transaction_id", "seq_no", "date_id", "customer_id", "product_id"]
    measure_cols = ["quantity", "unit_price_currency", "net_amount"]
    stored = model.stored(ORDER_ITEMS)
    lines = with_country(
        model.lines.select(*fact_cols, *measure_cols, "transaction_date"),
        model.customers,
        stored,
    )
    lines = with_product(
        lines,
        materialize(denormalize_products(model)),
        "sku",
        "brand_name",
        "category_name",
        key_source=stored,
    )
    return lines.withColumns(calendar_attributes("transaction_date")).select(
        *fact_cols,
        *measure_cols,
        "sku",
        "brand_name",
        "category_name",
        "country",
        "year",
        "quarter",
        "is_weekend",
    )


def returns_view(model: GoldModel) -> DataFrame:
    """Enrich returns with the first line matching their order and product, its customer and the product category."""
    fact_cols = [
        "order_id",
        "return_ts",
        "product_id",
        "reason",
        "return_days",
        "refund_amount",
    ]
    line_cols = ["seq_no", "customer_id", "channel", "unit_price_currency"]
    lines = model.lines.filter(all_not_null("product_id")).select(
        order_id(), "product_id", *line_cols
    )
    join_keys = ["order_id", "product_id"]
    first_lines = keep_first(lines, join_keys, ["seq_no"])
    returns = materialize(
        lookup_join(
            model.returns.select(*fact_cols),
            first_lines,
            join_keys,
            key_source=model.stored(RETURNS),
        )
    )
    products = materialize(with_category_name(model.products, model.categories))
    enriched = with_product(
        with_country(returns, model.customers),
        products,
        "sku",
        "category_name",
        key_source=returns,
    )
    return enriched.select(*fact_cols, *line_cols, "country", "sku", "category_name")
