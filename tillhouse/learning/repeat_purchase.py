"""Repeat-purchase propensity model."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import flag
from tillhouse.learning.logistic import fit_probability
from tillhouse.operators.dedup import all_not_null
from tillhouse.reports.customers import filter_identified_sales
from tillhouse.sources.storage import materialize

HORIZON_DAYS = 90
_FEATURES = {
    "silence": "recency_days / 365D",
    "log_silence": "log1p(recency_days) / 2",
    "log_visits": "log(visits)",
    "log_recent_visits": "log1p(recent_visits)",
    "log_tenure": "log1p(tenure_days) / 2",
}


def score_customers(
    lines: DataFrame, as_of: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the ``probability`` that each customer who purchased before ``as_of`` orders again within the horizon.

    The model is trained on a snapshot taken one horizon earlier, whose labels were known by ``as_of``.
    The returned ``ordered_again`` is the ground truth for evaluation and does not affect the prediction.
    """
    visits = materialize(
        filter_identified_sales(lines)
        .select("customer_id", "transaction_date")
        .distinct()
    )
    train_df = _build_feature_snapshot(
        visits, as_of - timedelta(days=horizon_days), horizon_days
    )
    probability = fit_probability(train_df, list(_FEATURES), "ordered_again")
    scoring_df = _build_feature_snapshot(visits, as_of, horizon_days)
    return scoring_df.select(
        "customer_id", "recency_days", "ordered_again", probability.alias("probability")
    )


def _build_feature_snapshot(
    visits: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build customer features from purchase dates before ``as_of``, with a label for reordering within the horizon."""
    days_ago = F.datediff(F.lit(as_of), "transaction_date")
    days_since_visit = F.when(days_ago > 0, days_ago)
    return (
        visits.groupBy("customer_id")
        .agg(
            F.min(days_since_visit).alias("recency_days"),
            F.max(days_since_visit).alias("tenure_days"),
            F.count(days_since_visit).alias("visits"),
            F.count_if(days_since_visit <= horizon_days).alias("recent_visits"),
            F.max(flag(days_ago.between(1 - horizon_days, 0))).alias("ordered_again"),
        )
        .filter(all_not_null("recency_days"))
        .withColumns({name: F.expr(formula) for name, formula in _FEATURES.items()})
    )
