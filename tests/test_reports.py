"""Check reports against hand-calculated results and reconciliation invariants that must hold for any input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.shop import make_sample_model
from tests.support import assert_rows, collect_sorted, parse_table
from tillhouse.model import GoldModel
from tillhouse.reports import carriers, customers, products, returns, revenue, snowflake

SCANS_SCHEMA = "order_id long, shipment_id long, delivered_at timestamp_ntz, ingested_at timestamp_ntz"
TERMS_SCHEMA = "carrier string, agreed_days int"


@pytest.fixture(scope="module")
def shop(spark) -> GoldModel:
    return make_sample_model(spark)


@pytest.fixture(scope="module")
def model(spark, mixed_archive) -> GoldModel:
    return GoldModel.from_archive(spark, mixed_archive)


def test_revenue_by_channel(shop):
    expected = """
        2025-01-01 INR web 3 2 4 400 110 300 150
        2025-03-01 INR app 2 1 3 300 0   300 300
        -          USD app 1 1 1 50  0   50  50
    """
    assert_rows(revenue.by_channel(shop.lines), expected)


def test_revenue_rollup_counts_distinct_orders_at_each_grain(shop):
    expected = """
        brand    INR T X Toys Xeno 3 6 580
        brand    INR T Y Toys -    1 1 20
        category INR T - Toys -    3 7 600
        total    INR - - -    -    3 7 600
        brand    USD - - -    -    1 1 50
        category USD - - -    -    1 1 50
        total    USD - - -    -    1 1 50
    """
    assert_rows(
        revenue.by_category_and_brand(
            shop.lines, shop.products, shop.categories, shop.brands
        ),
        expected,
    )


def test_cube_distinguishes_null_country_from_subtotal(shop):
    expected = """
        INR 3 IN - - 2 1 300
        INR 3 -  - - 1 1 300
        INR 7 -  - - 3 2 600
        USD 3 -  - - 1 0 50
        USD 7 -  - - 1 0 50
    """
    assert_rows(
        revenue.dashboard_cube(shop.lines, shop.customers).filter(
            "summed_over IN (3, 7)"
        ),
        expected,
    )


def test_growth_zero_fills_months_without_sales(shop):
    expected = """
        INR 2025-01-01 300 - - 300
        INR 2025-02-01 0   0 - 300
        INR 2025-03-01 300 - - 600
    """
    assert_rows(revenue.growth(shop.lines), expected)


def test_rolling_totals_cover_calendar_days(shop):
    expected = """
        INR 2025-01-16 0 0 200 200 - -
        INR 2025-01-17 0 0 0   200 - -
        INR 2025-02-08 0 0 0   300 - -
        INR 2025-02-09 0 0 0   100 - -
    """
    assert_rows(
        revenue.daily_trend(shop.lines).filter(
            "dayofyear(sales_date) IN (16, 17, 39, 40)"
        ),
        expected,
    )


def test_refunds_use_refund_month_and_order_currency(shop):
    expected = """
        2025-01-01 INR 300 200 100
        2025-02-01 INR 0   20  -20
        2025-03-01 INR 300 30  270
        2025-03-01 -   0   5   -5
        -          USD 50  0   50
    """
    assert_rows(revenue.after_refunds(shop.lines, shop.returns), expected)


def test_revenue_by_coupon(shop):
    expected = """
        save INR 2 1 1 400 110 300 0.275
        -    INR 1 1 0 300 0   300 0
        -    USD 1 0 0 50  0   50  0
    """
    assert_rows(revenue.by_coupon(shop.lines), expected)


def test_return_summary_at_policy_boundary(shop):
    expected = """
        2025-01-01 SIZE   2 1 1 0.5 15.5 15.5
        2025-02-01 BROKEN 1 0 0 0   -    -
        2025-03-01 BROKEN 2 2 0 0   -1   -1
    """
    assert_rows(returns.summary_by_reason(shop.returns), expected)


def test_return_rates_deduplicate_returns_per_order_and_purchase(shop):
    by_month = """
        2025-01-01 2 1 0.5 0 1 1
        2025-03-01 1 1 1   1 1 1
        -          1 0 0   0 0 0
    """
    by_product = f"""
        100 T 3 2 {2 / 3} 0.75
        200 T 1 1 1 0.75
        999 - 1 0 0 0
    """
    assert_rows(returns.rate_by_month(shop.lines, shop.returns), by_month)
    assert_rows(
        returns.rate_by_product(shop.lines, shop.returns, shop.products), by_product
    )


def test_carrier_volumes_and_returns(shop):
    volumes = """
        2025-01-01 BLUEDART Domestic      4 3 1 0.25 0.8
        2025-01-01 DHL      International 1 1 0 0    0.2
        -          -        International 1 1 0 0    1
    """
    rates = f"""
        BLUEDART Domestic      3 2 1 {1 / 3} SIZE
        DHL      International 1 1 1 1 SIZE
        -        International 1 1 0 0 -
    """
    assert_rows(carriers.monthly_volume(shop.shipments), volumes)
    assert_rows(carriers.return_rates(shop.shipments, shop.returns), rates)


def test_sla_compliance_uses_earliest_scan_and_latest_ingestion_time(spark, shop):
    scans = """
        1 1 2025-01-20T10:00:00 2025-01-21
        1 1 2025-01-12T23:59:59 2025-01-22
        1 2 2025-01-14T00:00:00 2025-01-15
        1 3 2025-01-09T12:00:00 2025-01-15
        2 1 -                   2025-01-31
    """
    expected = f"""
        2025-01-01 BLUEDART Domestic      2 4 1 1 1 1 0 {1 / 3} 2.5
        2025-01-01 DHL      International - 1 0 0 0 0 1 - -1
        -          -        International - 1 0 0 0 0 1 - -
    """
    scans = parse_table(spark, SCANS_SCHEMA, scans)
    terms = parse_table(spark, TERMS_SCHEMA, "BLUEDART 2")
    assert_rows(
        carriers.sla_compliance(shop.shipments, scans.union(scans), terms), expected
    )
    unscanned = carriers.sla_compliance(shop.shipments, scans.limit(0), terms).filter(
        "carrier = 'BLUEDART'"
    )
    assert_rows(unscanned, "2025-01-01 BLUEDART Domestic 2 4 0 0 0 4 0 - -")


def test_reporting_lag_uses_first_record_of_corrected_shipment(spark):
    schema = "record_id long, order_id long, shipment_id long, order_dt string, carrier string, ingested_at timestamp"
    records = """
        1 1 1 2025-01-10 ups 2025-01-11
        2 1 1 2025-01-10 dhl 2025-03-01
        3 2 1 2025-01-10 DHL 2025-01-19
        4 3 1 2025-01-10 DHL 2025-01-09
    """
    assert_rows(
        carriers.reporting_lag(parse_table(spark, schema, records)),
        "2025-01-01 DHL International 3 2 1 9",
    )


def test_customer_scores_and_cohorts(shop):
    cohorts = """
        2025-01-01 0 1 1 1
        2025-01-01 1 1 0 0
        2025-01-01 2 1 0 0
        2025-03-01 0 1 1 1
    """
    assert_rows(
        customers.rfm_scores(shop.lines), "7 INR 44 2 300 1 3 1 \n 8 INR 0 1 300 3 1 1"
    )
    assert_rows(customers.cohort_retention(shop.lines), cohorts)


def test_best_sellers_and_abc_classes(shop):
    classes = f"""
        INR 100 580 1 {580 / 600} A
        INR 200 20  2 1 C
        USD 999 50  1 1 A
    """
    assert_rows(
        products.best_sellers(shop.lines, shop.products),
        "2025-01-01 T 1 100 A 6 3\n2025-01-01 T 2 200 B 1 1",
    )
    assert_rows(products.abc_classes(shop.lines), classes)


def test_returns_join_to_first_order_line_with_matching_product(shop):
    expected = """
        1 100 1 IN Toys
        1 100 1 IN Toys
        1 200 2 IN Toys
        3 100 1 -  Toys
        8 -   - -  -
    """
    view = snowflake.returns_view(shop)
    assert_rows(
        view.select("order_id", "product_id", "seq_no", "country", "category_name"),
        expected,
    )


def test_report_totals_reconcile_with_fact_tables(model):
    line_count, net_amount = model.lines.agg(F.count("*"), F.sum("net_amount")).first()
    refund_amount = model.returns.agg(F.sum("refund_amount")).first()[0]
    rollup = revenue.by_category_and_brand(
        model.lines, model.products, model.categories, model.brands
    )
    net_revenue = revenue.after_refunds(model.lines, model.returns)

    assert revenue.by_channel(model.lines).agg(
        F.sum("line_count"), F.sum("net_amount")
    ).first() == (line_count, net_amount)
    assert (
        collect_sorted(rollup.groupBy("grain").sum("net_amount").drop("grain"))
        == [(net_amount,)] * 3
    )
    assert net_revenue.agg(F.sum("sales_amount"), F.sum("refund_amount")).first() == (
        net_amount,
        refund_amount,
    )
    assert snowflake.order_lines_view(model).count() == line_count


def test_shares_and_cumulative_counts_are_consistent(model):
    shares = (
        carriers.monthly_volume(model.shipments)
        .groupBy("month_start")
        .sum("month_share")
        .collect()
    )
    assert [share for _, share in shares] == pytest.approx([1] * len(shares))
    for month in returns.rate_by_month(model.lines, model.returns).collect():
        assert (
            month.within_7_days
            <= month.within_15_days
            <= month.within_30_days
            <= month.returned_orders
        )
    assert set(
        collect_sorted(
            customers.cohort_retention(model.lines).filter("months_since = 0"),
            "retention",
        )
    ) == {(1,)}
    aggs = (F.min_by("abc_class", "sales_rank"), F.max("cumulative_share"))
    assert set(
        collect_sorted(
            products.abc_classes(model.lines)
            .groupBy("currency")
            .agg(*aggs)
            .drop("currency")
        )
    ) == {("A", 1)}
