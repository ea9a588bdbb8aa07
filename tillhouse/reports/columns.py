"""Column expressions and dimension lookups shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join


def currency() -> Column:
    """Return the ``currency`` grouping column. Amounts are never summed across currencies."""
    return F.col("unit_price_currency").alias("currency")


def order_id() -> Column:
    """Alias ``transaction_id`` as ``order_id`` to match shipments and returns."""
    return F.col("transaction_id").alias("order_id")


def order_count() -> Column:
    return F.count_distinct("transaction_id").alias("order_count")


def with_product(
    df: DataFrame,
    products: DataFrame,
    *attributes: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left join the given product attributes; they are null if ``product_id`` is null or unmatched."""
    return lookup_join(
        df,
        products.select("product_id", *attributes),
        ["product_id"],
        key_source=key_source,
    )


def with_country(
    df: DataFrame, customers: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    return lookup_join(
        df,
        customers.select("customer_id", "country"),
        ["customer_id"],
        key_source=key_source,
    )


def with_category_name(df: DataFrame, categories: DataFrame) -> DataFrame:
    return lookup_join(
        df, categories.select("category_code", "category_name"), ["category_code"]
    )


def with_brand_name(df: DataFrame, brands: DataFrame) -> DataFrame:
    return lookup_join(df, brands.select("brand_code", "brand_name"), ["brand_code"])
