"""Test that estimates stay within their stated error bounds, using exact values computed with pandas."""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
import pytest

from tests.support import run_sql, run_reference_query
from tillhouse.plans import analytics

NULL = "(null)"


@pytest.fixture(scope="module", params=["odd_archive", "large_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(archive) -> pd.DataFrame:
    lines = (
        run_reference_query(archive, "fact_order_items")
        .to_pandas()
        .dropna(subset="transaction_date")
    )
    categories = run_reference_query(archive, "dim_products").to_pandas()[
        ["product_id", "category_code"]
    ]
    lines = lines.merge(categories, how="left").fillna(
        {"category_code": NULL, "unit_price_currency": NULL}
    )
    return lines.assign(
        month_start=[day.replace(day=1) for day in lines.transaction_date]
    )


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_distinct_buyers(spark, archive, sales):
    customer_sales = sales.dropna(subset="customer_id").assign(
        everything=NULL, always=NULL
    )
    grains = {
        "category_month": ["category_code", "month_start"],
        "category": ["category_code", "always"],
        "month": ["everything", "month_start"],
        "total": ["everything", "always"],
    }
    expected = {
        (grain, *group_key): (len(buyers), approx_estimate(buyers.nunique()))
        for grain, columns in grains.items()
        for group_key, buyers in customer_sales.groupby(columns).customer_id
    }
    rows = analytics.approx_distinct_buyers(spark, archive).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.line_count, row.buyers) == expected[
            row.grain, row.category_code or NULL, row.month_start or NULL
        ]


def test_active_customers(spark, archive, sales):
    buyers_by_day = (
        sales.dropna(subset="customer_id")
        .groupby("transaction_date")
        .customer_id.agg(set)
        .to_dict()
    )
    rows = (
        analytics.approx_active_customers(spark, archive)
        .orderBy("sales_date")
        .collect()
    )

    assert [row.sales_date for row in rows] == list(
        pd.date_range(min(buyers_by_day), max(buyers_by_day)).date
    )
    for day, *estimates in rows:
        windows = (
            [buyers_by_day.get(day - timedelta(days=lag), ()) for lag in range(days)]
            for days in (1, 7, 30)
        )
        assert estimates == [
            approx_estimate(len(set().union(*window))) for window in windows
        ]


def test_order_value_quantiles(spark, archive, sales):
    orders = sales.dropna(subset="net_amount").groupby(
        ["transaction_id", "unit_price_currency"]
    )
    order_values = orders.agg(
        value=("net_amount", "sum"), month=("month_start", "min")
    ).round(2)
    groups = order_values.groupby(["month", "unit_price_currency"]).value
    rows = analytics.approx_order_value_quantiles(spark, archive).collect()

    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group((row.month_start, row.currency or NULL))
        assert (row.order_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


@pytest.mark.parametrize("column", ["product_id", "customer_id"])
def test_heavy_hitters(spark, archive, column):
    counts = (
        run_sql(archive, f"SELECT {column} FROM raw_order_items")
        .drop_null()
        .to_pandas()[column]
        .value_counts()
    )
    rows = [
        row
        for row in analytics.approx_heavy_keys(spark, archive).collect()
        if row.key_column == column
    ]

    assert {row.total_rows for row in rows} == {counts.sum()}
    assert {row.key_value: row.estimated_rows for row in rows} == counts[
        counts >= 0.004 * counts.sum()
    ].to_dict()
