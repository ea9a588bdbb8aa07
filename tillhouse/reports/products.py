"""Product analysis: best sellers, ABC classification, pricing and market basket analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.facts.feed import ARRIVAL_ORDER
from tillhouse.functions.dates import quarter_start
from tillhouse.functions.money import safe_divide
from tillhouse.operators.baskets import (
    rank_co_occurring_items,
    collect_baskets,
    count_pairs,
    find_frequent_itemsets,
)
from tillhouse.operators.dedup import all_not_null, top_per_key
from tillhouse.operators.joins import join_as_of, lookup_join
from tillhouse.operators.ranking import running_totals
from tillhouse.reports.columns import currency, order_count, with_product
from tillhouse.sources.storage import materialize

LIST_CURRENCY = "INR"


def best_sellers(lines: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by units sold in each quarter and category."""
    sales = (
        lines.filter(all_not_null("transaction_date", "product_id", "quantity"))
        .groupBy(quarter_start("transaction_date").alias("quarter_start"), "product_id")
        .agg(F.sum("quantity").alias("units"), order_count())
    )
    group_cols = ["quarter_start", "category_code"]
    enriched = with_product(sales, products, "category_code", "sku")
    ranked = top_per_key(
        enriched, group_cols, [F.desc("units"), "product_id"], top_n, "sales_rank"
    )
    return ranked.select(
        *group_cols, "sales_rank", "product_id", "sku", "units", "order_count"
    )


def abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign an ABC class to each product with positive revenue.

    The class depends on the cumulative revenue share of higher-ranked products in the same currency.
    """
    revenue = (
        lines.filter(all_not_null("product_id"))
        .groupBy(currency(), "product_id")
        .agg(F.sum("net_amount").alias("net_amount"), F.lit(1).alias("products"))
        .filter(F.col("net_amount") > 0)
    )
    ranked = running_totals(
        revenue,
        ["currency"],
        [F.desc("net_amount"), "product_id"],
        ["net_amount", "products"],
    )
    preceding_sum = F.col("net_amount_before")
    total = F.col("net_amount_total")
    abc_class = (
        F.when(preceding_sum * 100 < total * a_percent, "A")
        .when(preceding_sum * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "currency",
        "product_id",
        "net_amount",
        (F.col("products_before") + 1).alias("sales_rank"),
        safe_divide(preceding_sum + F.col("net_amount"), total).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def list_price_variance(lines: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Compare each product's selling prices with its list price as of the order timestamp.

    The product dimension keeps no history, so list prices come from the raw product records.
    """
    required_cols = ["product_id", "transaction_ts", "quantity", "unit_price"]
    sales = lines.filter(
        (F.col("unit_price_currency") == LIST_CURRENCY) & all_not_null(*required_cols)
    ).select(*required_cols)
    joined = join_as_of(
        sales,
        product_versions,
        ["product_id"],
        "transaction_ts",
        ARRIVAL_ORDER,
        ["price"],
    )
    price_diff = F.col("unit_price") - F.col("price")
    return joined.groupBy("product_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("price").isNull()).alias("unlisted_lines"),
        F.count_if(price_diff < 0).alias("below_list"),
        F.count_if(price_diff > 0).alias("above_list"),
        F.sum(F.col("quantity") * price_diff).alias("variance_amount"),
    )


def discount_response(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of order line quantity on discount percentage for each category."""

    def snap_to_zero(value: Column) -> Column:
        return F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)

    valid_lines = lines.filter(
        (F.col("quantity") >= 1) & F.col("discount_percent").between(0, 100)
    )
    points = valid_lines.selectExpr(
        "product_id", "double(discount_percent) AS x", "double(quantity) AS y"
    )
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    slope = F.when(x_varies, safe_divide(F.covar_pop("x", "y"), F.var_pop("x")))
    return (
        with_product(points, products, "category_code")
        .groupBy("category_code")
        .agg(
            F.count("*").alias("line_count"),
            snap_to_zero(F.avg("y") - slope * F.avg("x")).alias("intercept"),
            snap_to_zero(slope).alias("slope"),
            snap_to_zero(
                F.when(
                    y_varies, safe_divide(slope * F.covar_pop("x", "y"), F.var_pop("y"))
                )
            ).alias("r_squared"),
        )
    )


def _get_basket_items(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct order-product pairs as (``basket``, ``item``) rows, along with the basket count."""
    purchases = lines.filter(all_not_null("product_id")).selectExpr(
        "transaction_id AS basket", "product_id AS item"
    )
    basket_items = materialize(purchases.distinct())
    return basket_items, basket_items.select("basket").distinct().count()


def _find_frequent_items(basket_items: DataFrame, min_count: int) -> DataFrame:
    return materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_count)
    )


def frequently_bought_together(
    lines: DataFrame, top_n: int = 5, min_count: int = 2
) -> DataFrame:
    """Return the ``top_n`` products most often purchased with each product, with confidence and lift."""
    basket_items, basket_count = _get_basket_items(lines)
    items = _find_frequent_items(basket_items, min_count)
    top_pairs = materialize(
        rank_co_occurring_items(
            count_pairs(collect_baskets(basket_items, items), min_count), top_n
        )
    )
    pairs = lookup_join(
        top_pairs, items.toDF("companion", "companion_baskets"), ["companion"]
    ).join(items, "item")
    confidence = safe_divide("pair_count", "baskets")
    return pairs.select(
        F.col("item").alias("product_id"),
        "companion_rank",
        F.col("companion").alias("companion_id"),
        "pair_count",
        confidence.alias("confidence"),
        safe_divide(confidence * basket_count, "companion_baskets").alias("lift"),
    )


def frequent_bundles(
    lines: DataFrame, min_support: Fraction = Fraction(1, 1000), min_baskets: int = 3
) -> DataFrame:
    """Find all frequent itemsets of two or more products that meet both ``min_support`` and ``min_baskets``."""
    basket_items, basket_count = _get_basket_items(lines)
    min_count = max(min_baskets, math.ceil(basket_count * min_support))
    items = _find_frequent_items(basket_items, min_count)
    return find_frequent_itemsets(
        collect_baskets(basket_items, items), min_count
    ).select(
        F.col("itemset").alias("product_ids"),
        F.size("itemset").alias("set_size"),
        "basket_count",
        safe_divide("basket_count", F.lit(basket_count)).alias("support"),
    )
