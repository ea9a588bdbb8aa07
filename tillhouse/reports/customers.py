"""Customer analysis: RFM scores, cohort retention and households. The guest account counts as one customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of
from tillhouse.functions.money import safe_divide, sum_or_zero
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.operators.ranking import running_totals
from tillhouse.reports.columns import currency, order_count
from tillhouse.sources.storage import materialize

_RFM_SCORE_LEVELS = 5


def filter_identified_sales(lines: DataFrame) -> DataFrame:
    """Return the order lines with a non-null customer ID and transaction date."""
    return lines.filter(all_not_null("customer_id", "transaction_date"))


def purchase_metrics(
    lines: DataFrame, group_cols: Sequence[Column | str], *measures: Column
) -> DataFrame:
    """Compute ``order_count``, ``recency_days`` and any additional ``measures`` for each group.

    Recency is the number of days from the group's last sale to the latest sale across all groups.
    """
    last_date = F.max("transaction_date").alias("last_date")
    totals = materialize(
        filter_identified_sales(lines)
        .groupBy(*group_cols)
        .agg(last_date, order_count(), *measures)
    )
    as_of_date = totals.agg(F.max("last_date")).first()[0]
    return totals.withColumn(
        "recency_days", F.datediff(F.lit(as_of_date).cast("date"), "last_date")
    )


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and spend from 1 to 5 by percentile rank within each currency.

    To avoid sorting all customers, the distinct metric values are ranked to find the minimum value for each
    score, and this small threshold table is joined back.
    """
    customer_metrics = purchase_metrics(
        lines, ["customer_id", currency()], sum_or_zero("net_amount").alias("spend")
    )
    # Wrap currency in a struct for a null-safe join key, so customers with a null currency still match thresholds.
    customers = customer_metrics.withColumn("market", F.struct("currency"))
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        "market", list(metrics), "measure", "merit"
    )
    histogram = metric_values.groupBy("market", "measure", "merit").agg(
        F.count("*").alias("peers")
    )
    ranked = running_totals(histogram, ["market", "measure"], ["merit"], ["peers"])
    quintile = F.expr(f"1 + {_RFM_SCORE_LEVELS} * peers_before DIV peers_total")

    def get_thresholds(measure: str) -> Column:
        value = F.when(F.col("measure") == measure, F.col("merit"))
        return F.array(
            *(
                F.min(F.when(quintile >= score, value))
                for score in range(1, _RFM_SCORE_LEVELS + 1)
            )
        ).alias(measure)

    def get_score(measure: str) -> Column:
        return F.size(
            F.filter(measure, lambda threshold: metrics[measure] >= threshold)
        ).alias(measure)

    scored = lookup_join(
        customers,
        materialize(ranked.groupBy("market").agg(*map(get_thresholds, metrics))),
        ["market"],
    )
    return scored.select(
        "customer_id",
        "currency",
        "recency_days",
        "order_count",
        "spend",
        *map(get_score, metrics),
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    active = (
        filter_identified_sales(lines)
        .select("customer_id", month_of("transaction_date").alias("month"))
        .distinct()
    )
    cohorts = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    counts = materialize(
        cohorts.groupBy("cohort_month", "month").agg(
            F.count("*").alias("active_customers")
        )
    )
    month_spine = (
        counts.filter(F.col("month") == F.col("cohort_month"))
        .select("cohort_month", F.col("active_customers").alias("cohort_size"))
        .withColumn("last_month", counts.agg(F.max("month")).scalar())
        .withColumn(
            "month",
            F.explode(
                F.sequence("cohort_month", "last_month", F.expr("INTERVAL 1 MONTH"))
            ),
        )
    )
    return (
        month_spine.join(counts, ["cohort_month", "month"], "left")
        .fillna({"active_customers": 0})
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention"),
        )
    )


def households(customers: DataFrame) -> DataFrame:
    """Cluster customers linked directly or transitively by a shared email or shipping address.

    Customers who share a value are linked to the lowest ID among them, so a parcel locker used by a million
    customers produces a million edges rather than one per pair.
    """
    email = F.when(F.col("email").contains("@"), F.col("email")).alias("email")
    contacts = materialize(
        customers.select(
            "customer_id", email, F.lower("shipping_address").alias("address")
        )
    )
    match_keys = contacts.unpivot(
        "customer_id", ["email", "address"], "kind", "value"
    ).filter(all_not_null("value"))
    key_stats = match_keys.groupBy("kind", "value").agg(
        F.min("customer_id").alias("anchor"), F.count("*").alias("users")
    )
    edges = lookup_join(
        match_keys,
        materialize(key_stats.filter(F.col("users") > 1)),
        ["kind", "value"],
        "inner",
    )
    members = connected_components(edges.selectExpr("customer_id AS a", "anchor AS b"))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    linked = lookup_join(members, clusters, ["component"]).selectExpr(
        "node AS customer_id", "cluster_id", "cluster_size"
    )
    singletons = contacts.selectExpr(
        "customer_id", "customer_id AS cluster_id", "1L AS cluster_size"
    )
    return (
        union_by_name([linked, singletons])
        .groupBy("customer_id")
        .agg(
            F.min("cluster_id").alias("cluster_id"),
            F.max("cluster_size").alias("cluster_size"),
        )
    )
