"""Logistic regression that returns the fitted model as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.sources.storage import materialize


def fit_probability(
    examples: DataFrame, feature_columns: Sequence[str], label_column: str
) -> Column:
    """Fit a 0/1 label on all examples and return the predicted probability expression. Features must be non-null."""
    train_df = materialize(
        examples.select(
            label_column,
            F.array(*feature_columns).cast("array<double>").alias("features"),
        )
    )
    total, positives = train_df.agg(F.count("*"), sum_or_zero(label_column)).first()
    if positives in (0, total):
        return F.lit((positives + 0.5) / (total + 1))
    vectorized_df = train_df.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(labelCol=label_column, regParam=1e-3, tol=1e-5).fit(
        vectorized_df
    )
    margin = sum(
        (
            F.col(name) * float(coef)
            for name, coef in zip(feature_columns, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + F.exp(-margin))
