"""Evaluate the models against simple baselines on held-out data and check for data leakage."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import run_reference_query
from tillhouse.learning import (
    forecast,
    recommendations,
    repeat_purchase,
    return_risk,
    segments,
)
from tillhouse.model import GoldModel
from tillhouse.plans import models

SPLIT_DATE = date(2025, 9, 1)
FORECAST_START = date(2025, 12, 4)


@pytest.fixture(scope="module")
def sales(large_archive) -> pd.DataFrame:
    """Return dated order lines with their category and return flag, computed without Spark."""

    def load_reference(name: str) -> pd.DataFrame:
        return run_reference_query(large_archive, name).to_pandas()

    returned = (
        load_reference("fact_returns")[["order_id", "product_id"]]
        .dropna()
        .drop_duplicates()
        .assign(came_back=1)
    )
    return (
        load_reference("fact_order_items")
        .dropna(subset="transaction_date")
        .merge(
            load_reference("dim_products")[["product_id", "category_code"]], how="left"
        )
        .merge(returned.rename(columns={"order_id": "transaction_id"}), how="left")
        .fillna({"came_back": 0})
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_same_scores(
    left_df, right_df, key_columns: list[str], score_column: str
) -> None:
    left, right = (
        df.toPandas().set_index(key_columns)[score_column].sort_index()
        for df in (left_df, right_df)
    )
    pd.testing.assert_series_equal(left, right, rtol=1e-6)


def test_return_risk_beats_category_baseline_and_is_calibrated(
    spark, large_archive, sales
):
    scored = models.return_risk_model(spark, large_archive).toPandas()
    sales = sales.fillna({"category_code": "unknown"})
    category_rates = (
        sales[sales.transaction_date < SPLIT_DATE]
        .groupby("category_code")
        .came_back.mean()
    )
    holdout = sales[sales.transaction_date >= SPLIT_DATE].merge(
        scored, how="outer", validate="1:1"
    )

    assert (holdout.returned == holdout.came_back).all()
    assert holdout.risk.between(0, 1).all()
    baseline_auc = area_under_curve(
        holdout.returned, holdout.category_code.map(category_rates).fillna(0)
    )
    assert area_under_curve(holdout.returned, holdout.risk) > baseline_auc
    assert holdout.risk.mean() == pytest.approx(holdout.returned.mean(), rel=0.15)


def test_return_risk_does_not_leak_holdout_labels(spark, small_archive):
    model = GoldModel.from_archive(spark, small_archive)
    # Add a backdated copy of each order's first line so that many purchases span the train/test split.
    overrides = {"seq_no": F.lit(0), "transaction_date": F.lit(date(2025, 1, 1))}
    backdated_lines = model.lines.where("seq_no = 1").withColumns(overrides)
    lines = model.lines.unionByName(backdated_lines)
    holdout_keys = lines.where(F.col("transaction_date") >= SPLIT_DATE).selectExpr(
        "transaction_id AS order_id", "product_id"
    )
    train_returns = model.returns.join(
        holdout_keys, ["order_id", "product_id"], "left_anti"
    )

    scores = [
        return_risk.score_lines(lines, df, model.products, SPLIT_DATE)
        for df in (model.returns, train_returns)
    ]
    assert_same_scores(*scores, ["transaction_id", "seq_no"], "risk")


def test_repeat_purchase_beats_recency_baseline_and_is_calibrated(
    spark, large_archive, sales
):
    scored = (
        models.repeat_purchase_model(spark, large_archive)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    last_order_dates = (
        sales[sales.transaction_date < SPLIT_DATE]
        .groupby("customer_id")
        .transaction_date.max()
    )
    holdout_customers = sales[
        sales.transaction_date.between(SPLIT_DATE, date(2025, 11, 29))
    ].customer_id

    assert list(scored.index) == list(last_order_dates.index)
    assert list(scored.recency_days) == [
        (SPLIT_DATE - day).days for day in last_order_dates
    ]
    assert list(scored.ordered_again) == list(
        last_order_dates.index.isin(holdout_customers).astype(int)
    )
    baseline_auc = area_under_curve(scored.ordered_again, -scored.recency_days)
    assert area_under_curve(scored.ordered_again, scored.probability) > baseline_auc
    assert scored.probability.mean() == pytest.approx(
        scored.ordered_again.mean(), abs=0.05
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_archive, sales):
    result = models.demand_forecast(spark, large_archive).toPandas()
    units = sales.groupby(["category_code", "transaction_date"]).quantity.sum()
    last_week = {
        day.weekday(): day.date() for day in pd.date_range(end="2025-12-03", periods=7)
    }
    keys = list(zip(result.category_code, result.forecast_date))

    assert len(set(keys)) == len(keys) == 28 * sales.category_code.nunique()
    assert list(result.actual_units) == [units.get(key, 0) for key in keys]
    baseline = np.array(
        [units.get((category, last_week[day.weekday()]), 0) for category, day in keys]
    )
    error = (result.forecast_units - result.actual_units).abs().sum()
    assert error < 0.95 * (baseline - result.actual_units).abs().sum()


def test_recommendations_beat_popularity_baseline(spark, large_archive, sales):
    result = models.product_recommendations(spark, large_archive).toPandas()
    result = result.sort_values(["customer_id", "recommendation_rank"])
    purchases = sales.dropna(subset=["customer_id", "product_id"])
    train = purchases[purchases.transaction_date < SPLIT_DATE]
    holdout = purchases[purchases.transaction_date >= SPLIT_DATE]
    train_pairs, holdout_pairs = (
        set(zip(split.customer_id, split.product_id)) for split in (train, holdout)
    )
    recommended_pairs = set(zip(result.customer_id, result.product_id))

    assert (
        list(result.recommendation_rank)
        == list(range(1, 11)) * train.customer_id.nunique()
    )
    assert len(recommended_pairs) == len(result) and not recommended_pairs & train_pairs
    assert (result.groupby("customer_id").score.diff().dropna() <= 0).all()
    best_sellers = list(
        train.groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False)
        .index
    )
    baseline_pairs = {
        pair
        for customer in train.customer_id.unique()
        for pair, _ in zip(
            (
                p
                for p in ((customer, product) for product in best_sellers)
                if p not in train_pairs
            ),
            range(10),
        )
    }
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)


def test_future_sales_do_not_leak_into_models(spark, small_archive):
    model = GoldModel.from_archive(spark, small_archive)
    cases = [
        (
            lambda lines: repeat_purchase.score_customers(lines, SPLIT_DATE),
            SPLIT_DATE,
            ["customer_id"],
            "probability",
        ),
        (
            lambda lines: forecast.forecast_units(
                lines, model.products, FORECAST_START
            ),
            FORECAST_START,
            ["category_code", "forecast_date"],
            "forecast_units",
        ),
        (
            lambda lines: recommendations.recommend(lines, model.products, SPLIT_DATE),
            SPLIT_DATE,
            ["customer_id", "recommendation_rank"],
            "score",
        ),
    ]
    for predict, cutoff, keys, column in cases:
        assert_same_scores(
            predict(model.lines),
            predict(model.lines.where(F.col("transaction_date") < cutoff)),
            keys,
            column,
        )


def test_segments_are_compact_and_converged(spark, large_archive, sales):
    result = (
        models.customer_segments(spark, large_archive)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    by_customer = sales.groupby("customer_id")
    last_order_dates = by_customer.transaction_date.max()

    assert list(result.recency_days) == [
        (last_order_dates.max() - day).days for day in last_order_dates
    ]
    assert list(result.order_count) == list(by_customer.transaction_id.nunique())
    assert list(result.coupon_share) == pytest.approx(
        list(by_customer.coupon_flag.mean())
    )
    features = np.column_stack(
        [
            np.log1p(result.recency_days),
            np.log1p(result.order_count),
            result.coupon_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()


def test_identical_customers_share_one_segment(spark):
    rows = [(customer, customer, date(2025, 1, 1), 0) for customer in range(3)]
    lines = spark.createDataFrame(
        rows,
        "customer_id long, transaction_id long, transaction_date date, coupon_flag int",
    )
    assert {row.segment for row in segments.segment_customers(lines).collect()} == {0}


def test_recommends_all_unpurchased_products_for_small_catalog(spark):
    rows = [(1, 10), (1, 11), (1, 12), (2, 10), (3, 12), (3, None), (None, 13)]
    lines = spark.createDataFrame(rows, "customer_id long, product_id long")
    products = spark.createDataFrame(
        [(10, "A"), (11, None)], "product_id long, category_code string"
    )
    result = recommendations.recommend(
        lines.withColumn("transaction_date", F.lit(date(2025, 1, 1))),
        products,
        SPLIT_DATE,
    )
    assert {(row.customer_id, row.product_id) for row in result.collect()} == {
        (2, 11),
        (2, 12),
        (3, 10),
        (3, 11),
    }


def test_candidate_pruning_matches_full_catalog_ranking(spark):
    lines = spark.range(400).selectExpr(
        "nullif(if(id < 60, 0, id % 25), 3) AS customer_id",
        "nullif(pmod(hash(id), 8) * 3 + if(id % 5 = 0, id, id % 25) % 3, 4) AS product_id",
        "DATE '2025-01-01' AS transaction_date",
    )
    products = spark.range(22).selectExpr(
        "id AS product_id", "nullif(string(id % 3), '2') AS category_code"
    )
    unpruned = recommendations.recommend(lines, products, SPLIT_DATE, top=24).where(
        "recommendation_rank <= 2"
    )
    pruned = recommendations.recommend(lines, products, SPLIT_DATE, top=2)
    assert_same_scores(
        pruned, unpruned, ["customer_id", "recommendation_rank"], "product_id"
    )


def test_forecast_recovers_weekly_seasonality_despite_outlier_and_missing_day(spark):
    def seasonal_units(day: date) -> int:
        return 30 if day.weekday() >= 5 else 10

    train_dates = [
        FORECAST_START - timedelta(days=lag) for lag in range(1, 71) if lag != 9
    ]
    rows = [(1, day, seasonal_units(day)) for day in train_dates]
    rows += [
        (1, train_dates[2], 5000),
        (1, None, 7),
        (None, train_dates[0], 7),
        (2, train_dates[0], 7),
        (1, train_dates[0], None),
    ]
    lines = spark.createDataFrame(
        rows, "product_id long, transaction_date date, quantity int"
    )
    products = spark.sql(
        "VALUES (1L, 'TOYS'), (2L, NULL) AS products(product_id, category_code)"
    )
    result = forecast.forecast_units(lines, products, FORECAST_START).collect()

    assert len(result) == 28
    assert [row.forecast_units for row in result] == pytest.approx(
        [seasonal_units(row.forecast_date) for row in result]
    )


def test_return_risk_detects_always_returned_product_despite_nulls(spark):
    lines = spark.range(2000).selectExpr(
        "id AS transaction_id",
        "1 AS seq_no",
        "nullif(id % 5, 4) AS product_id",
        "nullif(id % 7, 0) AS customer_id",
        "if(id % 3 = 0, 'web', NULL) AS channel",
        "nullif(id % 11 * 20, 40) AS discount_percent",
        "date_add(DATE '2025-08-01', int(id / 50)) AS transaction_date",
    )
    returns = lines.where("product_id = 0").selectExpr(
        "transaction_id AS order_id", "product_id"
    )
    products = spark.sql(
        "VALUES (0L, 'TOYS'), (1L, 'TOYS'), (2L, NULL) AS products(product_id, category_code)"
    )
    scored = return_risk.score_lines(lines, returns, products, SPLIT_DATE).toPandas()

    assert len(scored) == 450 and scored.risk.between(0, 1).all()
    assert area_under_curve(scored.returned, scored.risk) == 1


def test_repeat_purchase_separates_repeat_and_one_time_customers(spark):
    # Even customer IDs buy every month; odd IDs buy in one month only. Some lines have a null customer or date.
    lines = spark.range(100 * 12).selectExpr(
        "nullif(id % 100, 99) AS customer_id",
        "if(id % 2 = 0 OR id DIV 100 = id % 100 % 5, make_date(2025, id DIV 100 + 1, 10), NULL) AS transaction_date",
    )
    scored = repeat_purchase.score_customers(lines, SPLIT_DATE).toPandas()

    assert len(scored) == 99
    assert (
        list(scored.probability.round())
        == list(scored.ordered_again)
        == list(1 - scored.customer_id % 2)
    )
