"""Next-purchase product recommendations for each customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.operators.dedup import all_not_null, top_per_key
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.operators.ranking import running_totals
from tillhouse.reports.columns import with_product
from tillhouse.sources.storage import materialize

_GLOBAL_SCOPE = "shop"


def recommend(
    lines: DataFrame, products: DataFrame, as_of: date, top: int = 10
) -> DataFrame:
    """Recommend the ``top`` products each customer has not yet purchased, using order lines dated before ``as_of``.

    The ``score`` is the probability that the product is the customer's next purchase under a Dirichlet-multinomial
    model: the category is drawn from the customer's preferences, shrunk towards the global category distribution,
    and the product is then drawn by popularity within that category.

    To avoid a cross join of customers and products, products are ranked once per category and once globally.
    For a customer who has purchased n products in a ranking, only its first ``top + n`` can be recommended, so
    these candidates give the exact result and their number is linear in the number of purchases.
    """
    history = lines.filter(
        all_not_null("customer_id", "product_id") & (F.col("transaction_date") < as_of)
    )
    purchases = with_product(
        history.select("customer_id", "product_id").distinct(),
        products,
        "category_code",
    )
    purchases = materialize(purchases)
    category_scope = F.concat_ws(" ", F.lit("category"), "category_code")
    scoped_purchases = purchases.withColumn(
        "shelf", F.explode(F.array(category_scope, F.lit(_GLOBAL_SCOPE)))
    )

    buyer_counts = scoped_purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers"), F.lit(1).alias("products")
    )
    ranked = running_totals(
        buyer_counts,
        ["shelf"],
        [F.desc("buyers"), "product_id"],
        ["buyers", "products"],
    )
    product_rankings = materialize(
        ranked.select(
            "shelf",
            F.col("products_before").alias("place"),
            "product_id",
            safe_divide("buyers", "buyers_total").alias("shelf_share"),
            safe_divide("buyers", F.lit(purchases.count())).alias("shop_share"),
        )
    )

    prior_strength = _estimate_prior_strength(purchases)
    posterior_strength = (
        F.max("owned").over(Window.partitionBy("customer_id")) + prior_strength
    )
    candidate_ranks = (
        scoped_purchases.groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
        .withColumn(
            "taste",
            F.when(F.col("shelf") == _GLOBAL_SCOPE, 0).otherwise(F.col("owned"))
            / posterior_strength,
        )
        .withColumn("openness", prior_strength / posterior_strength)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("owned") + top - 1)))
    )
    score = F.col("taste") * F.col("shelf_share") + F.col("openness") * F.col(
        "shop_share"
    )
    candidates = lookup_join(
        candidate_ranks, product_rankings, ["shelf", "place"], "inner"
    )
    scored_candidates = candidates.select(
        "customer_id", "product_id", score.alias("score")
    )
    unpurchased = (
        union_by_name(
            [scored_candidates, purchases.select("customer_id", "product_id")]
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.every(all_not_null("score")).alias("is_new"),
        )
        .filter("is_new")
    )
    top_products = top_per_key(
        unpurchased,
        ["customer_id"],
        [F.desc("score"), "product_id"],
        top,
        "recommendation_rank",
    )
    return top_products.select(
        "customer_id", "recommendation_rank", "product_id", "score"
    )


def _estimate_prior_strength(purchases: DataFrame) -> float:
    """Estimate the Dirichlet prior's concentration, as a pseudo-count of purchases, by the method of moments.

    The more often two purchases by the same customer share a category, beyond chance, the weaker the prior.
    """
    count = F.col("count").cast("double")
    agreement = safe_divide(
        F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
    ).alias("agreement")
    counts = purchases.groupBy("customer_id", "category_code").count()
    expected = purchases.groupBy("category_code").count().agg(agreement).scalar()
    observed = (
        counts.groupBy("customer_id")
        .agg(agreement)
        .agg(F.avg("agreement").alias("agreement"))
    )
    overdispersion = (
        observed.select(
            safe_divide(F.col("agreement") - expected, 1 - expected)
        ).first()[0]
        or 0.0
    )
    return 1 / min(max(overdispersion, 0.001), 0.9) - 1
