"""Market basket analysis: exact co-occurrence counts for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.sources.storage import keeping_last_step, materialize

SLICE_ITEMS = 256


def collect_baskets(basket_items: DataFrame, allowed_items: DataFrame) -> DataFrame:
    """Aggregate (``basket``, ``item``) rows into distinct ``items`` arrays with their basket count as ``weight``.

    Only items in ``allowed_items`` are kept, which bounds the length of each array.
    """
    filtered_items = lookup_join(
        basket_items, allowed_items.select("item"), ["item"], "inner"
    )
    baskets = filtered_items.groupBy("basket").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    return (
        baskets.filter(F.size("items") > 1)
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )


def count_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return ``pair_count`` for each pair (``item`` < ``companion``) that occurs in at least ``min_count`` baskets.

    Baskets are split into slices of ``SLICE_ITEMS`` items and the slice pairs are repartitioned, so a very large
    basket is spread across tasks. Partial aggregation before the shuffle handles skew from popular items.
    """
    starts = F.sequence(F.lit(1), F.size("items"), F.lit(SLICE_ITEMS))
    return (
        baskets.select(
            "weight",
            F.transform(
                starts, lambda start: F.slice("items", start, SLICE_ITEMS)
            ).alias("slices"),
        )
        .selectExpr("weight", "slices", "posexplode(slices) AS (position, lower)")
        .selectExpr(
            "weight",
            "lower",
            "explode(slice(slices, position + 1, size(slices))) AS upper",
        )
        .repartition(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .selectExpr("weight", "upper", "explode(lower) AS item")
        .selectExpr("weight", "item", "explode(upper) AS companion")
        .filter("item < companion")
        .groupBy("item", "companion")
        .agg(F.sum("weight").alias("pair_count"))
        .filter(F.col("pair_count") >= min_count)
    )


def rank_co_occurring_items(pairs: DataFrame, top_n: int) -> DataFrame:
    """Return each item's ``top_n`` co-occurring items by pair count, ranked in ``companion_rank``."""
    symmetric_pairs = pairs.selectExpr(
        "stack(2, item, companion, companion, item) AS (item, companion)", "pair_count"
    )
    return top_per_key(
        symmetric_pairs,
        ["item"],
        [F.desc("pair_count"), "companion"],
        top_n,
        "companion_rank",
    )


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return every sorted ``itemset`` of two or more items with a ``basket_count`` of at least ``min_count``.

    Itemsets grow by one item per iteration. Each occurrence tracks its candidate extensions in ``tail``: the later
    items in its basket that form a frequent pair with every member. Only frequent itemsets are extended.
    """
    with keeping_last_step(baskets.sparkSession):
        return materialize(_grow_itemsets(materialize(baskets), min_count))


def _grow_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    pairs = materialize(count_pairs(baskets, min_count))
    partners = pairs.groupBy("item").agg(F.collect_set("companion").alias("partners"))

    def extend(occurrences: DataFrame) -> DataFrame:
        """Extend each itemset occurrence with each candidate item in its ``tail``."""
        return lookup_join(
            occurrences.withColumn("item", F.explode("tail")), partners, ["item"]
        ).select(
            F.array_append("itemset", F.col("item")).alias("itemset"),
            F.array_intersect("tail", "partners").alias("tail"),
            "weight",
        )

    frequent_itemsets = [
        pairs.select(
            F.array("item", "companion").alias("itemset"),
            F.col("pair_count").alias("basket_count"),
        )
    ]
    occurrences = extend(
        extend(
            baskets.selectExpr(
                "CAST(array() AS array<bigint>) AS itemset", "items AS tail", "weight"
            )
        )
    )
    while True:
        extendable = occurrences.filter(F.size("tail") > 0).groupBy("itemset", "tail")
        extendable = materialize(extendable.agg(F.sum("weight").alias("weight")))
        if extendable.isEmpty():
            return union_by_name(frequent_itemsets)
        candidates = extend(extendable)
        support_counts = candidates.groupBy("itemset").agg(
            F.sum("weight").alias("basket_count")
        )
        frequent_itemsets.append(
            materialize(support_counts.filter(F.col("basket_count") >= min_count))
        )
        occurrences = lookup_join(
            candidates, frequent_itemsets[-1].select("itemset"), ["itemset"], "inner"
        )
