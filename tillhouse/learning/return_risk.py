"""Predict the probability that an order line is returned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.learning.logistic import fit_probability
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.reports.columns import order_id, with_product
from tillhouse.reports.returns import returned_purchases
from tillhouse.session import run_concurrently
from tillhouse.sources.storage import materialize

_FOLDS = 5
_PURCHASE_KEY = ["order_id", "product_id"]
# Smoothing weights: the line count at which a value's observed return rate has the same weight as the prior.
_PRIOR_LINES = {"category_code": 50, "channel": 50, "product_id": 40, "customer_id": 30}


def score_lines(
    lines: DataFrame, returns: DataFrame, products: DataFrame, split_date: date
) -> DataFrame:
    """Train on lines before ``split_date`` and return the rest with their predicted ``risk`` and ``returned`` label.

    The features are the discount and the smoothed historical return rates of the line's category, channel, product
    and customer. Training rates are computed out of fold, with folds assigned by order, to prevent label leakage.
    """
    dated_lines = lines.filter(all_not_null("transaction_date")).select(
        order_id(),
        "seq_no",
        "product_id",
        "customer_id",
        "channel",
        F.when(
            F.col("discount_percent").between(0, 100),
            F.col("discount_percent").cast("double") / 50,
        )
        .otherwise(0.0)
        .alias("discount"),
        (F.col("transaction_date") >= split_date).alias("is_scored"),
    )
    dated_lines = materialize(dated_lines)
    categorised = with_product(dated_lines, products, "category_code")
    labelled = lookup_join(
        categorised, returned_purchases(returns), _PURCHASE_KEY, key_source=dated_lines
    )
    fold = F.when(F.col("is_scored"), _FOLDS).otherwise(
        F.pmod(F.hash("order_id"), F.lit(_FOLDS))
    )
    examples = materialize(labelled.fillna({"returned": 0}).withColumn("fold", fold))
    scoring_df = examples.filter("is_scored")
    # A purchase with lines on both sides of the split has one label, so exclude it from training to avoid leakage.
    scoring_purchases = scoring_df.select(
        *_PURCHASE_KEY, F.lit(True).alias("straddles")
    ).distinct()
    training_df = lookup_join(
        examples.filter("NOT is_scored"), scoring_purchases, _PURCHASE_KEY
    ).filter(F.col("straddles").isNull())
    # Keep the line key, which is needed to spread skewed customers and products across partitions.
    training_df = materialize(
        training_df.select(
            "order_id", "seq_no", *_PRIOR_LINES, "discount", "fold", "returned"
        )
    )

    line_count, return_count = training_df.agg(
        F.count("*"), sum_or_zero("returned")
    ).first()
    global_rate = F.lit((return_count + 0.5) / (line_count + 1))
    histories = run_concurrently(
        lines.sparkSession,
        lambda feature: materialize(_out_of_fold_counts(training_df, feature)),
        _PRIOR_LINES,
    )
    priors = {
        **dict.fromkeys(_PRIOR_LINES, global_rate),
        "product_id": _smoothed_return_rate("category_code", global_rate),
    }
    lifts = {
        f"{feature}_lift": F.log(_smoothed_return_rate(feature, prior) / prior)
        for feature, prior in priors.items()
    }

    def with_features(source_df: DataFrame) -> DataFrame:
        df = source_df
        for feature, history in zip(_PRIOR_LINES, histories):
            df = lookup_join(df, history, [feature], key_source=source_df)
        return df.withColumns(lifts)

    risk = fit_probability(with_features(training_df), ["discount", *lifts], "returned")
    line_key = [F.col("order_id").alias("transaction_id"), "seq_no"]
    return with_features(scoring_df).select(*line_key, "returned", risk.alias("risk"))


def _out_of_fold_counts(training_df: DataFrame, feature: str) -> DataFrame:
    """Count out-of-fold lines and returns per feature value and fold. The last array entry covers all folds."""
    fold_exprs = (
        f"named_struct('lines', count_if(fold != {fold}), 'returns', count_if(fold != {fold} AND returned = 1))"
        for fold in range(_FOLDS + 1)
    )
    return training_df.groupBy(feature).agg(
        F.expr(f"array({', '.join(fold_exprs)})").alias(f"{feature}_history")
    )


def _smoothed_return_rate(feature: str, prior: Column) -> Column:
    counts = F.col(f"{feature}_history")[F.col("fold")]
    prior_weight = _PRIOR_LINES[feature]
    return F.coalesce(
        (counts["returns"] + prior_weight * prior) / (counts["lines"] + prior_weight),
        prior,
    )
