"""Behavioural customer segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.customers import purchase_metrics

_FEATURES = ["recency_days", "order_count", "coupon_share"]


def segment_customers(
    lines: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster customers with k-means on standardised log recency, log order count and coupon share.

    Segments are numbered from most to least recently active.
    """
    metrics = purchase_metrics(
        lines, ["customer_id"], F.avg("coupon_flag").alias("coupon_share")
    )
    customers = metrics.select("customer_id", *_FEATURES)
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    scaled_cols = _standardize(
        customers,
        [F.log1p("recency_days"), F.log1p("order_count"), F.col("coupon_share")],
    )
    features_df = customers.select(
        array_to_vector(F.array(*scaled_cols)).alias("features")
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3).fit(features_df)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = F.array(
        *(
            sum((col - value) ** 2 for col, value in zip(scaled_cols, centroid))
            for centroid in centroids
        )
    )
    nearest = F.array_position("distances", F.array_min("distances")).cast("int") - 1
    return (
        customers.withColumn("distances", distances)
        .withColumn("segment", nearest)
        .drop("distances")
    )


def _standardize(df: DataFrame, axes: list[Column]) -> list[Column]:
    """Scale each column to zero mean and unit variance. Constant columns become 0."""
    stats = df.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in axes
        )
    ).first()
    return [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(axes, stats)
    ]
