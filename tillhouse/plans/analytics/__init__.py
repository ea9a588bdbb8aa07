"""Business reports. Amounts are computed as decimals and cast to doubles on output.

``data_dir`` is an archive directory. Reports that only read the gold model also accept a lakehouse root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dimensions import CARRIER_TERMS, PRODUCTS
from tillhouse.facts import ORDER_ITEMS, SHIPMENTS
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.lakehouse import Lakehouse, open_model
from tillhouse.reports import (
    carriers,
    customers,
    estimates,
    products,
    returns,
    revenue,
    snowflake,
)
from tillhouse.sources.archive import DELIVERY_SCANS, read_archive
from tillhouse.sources.tables import Table


def snowflake_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to the product, brand, category, customer and date dimensions."""
    return cast_decimals_to_double(
        snowflake.order_lines_view(open_model(spark, data_dir))
    )


def snowflake_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join returns to their original order lines and the product, category and customer dimensions."""
    return snowflake.returns_view(open_model(spark, data_dir))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, order count and average order value by channel and currency."""
    return cast_decimals_to_double(
        revenue.by_channel(open_model(spark, data_dir).lines)
    )


def revenue_by_category_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and units by brand, with category subtotals and a total per currency."""
    model = open_model(spark, data_dir)
    return cast_decimals_to_double(
        revenue.by_category_and_brand(
            model.lines, model.products, model.categories, model.brands
        )
    )


def revenue_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, orders and buyers over country, quarter and channel."""
    model = open_model(spark, data_dir)
    return cast_decimals_to_double(
        revenue.dashboard_cube(model.lines, model.customers, model.stored(ORDER_ITEMS))
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and year-to-date revenue per currency."""
    return cast_decimals_to_double(revenue.growth(open_model(spark, data_dir).lines))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales with rolling totals and anomaly flags."""
    return cast_decimals_to_double(
        revenue.daily_trend(open_model(spark, data_dir).lines)
    )


def net_revenue_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by currency, net of refunds paid in the same month."""
    model = open_model(spark, data_dir)
    return cast_decimals_to_double(revenue.after_refunds(model.lines, model.returns))


def coupon_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare orders, reuse, discount and revenue across coupons, including sales with no coupon."""
    return cast_decimals_to_double(revenue.by_coupon(open_model(spark, data_dir).lines))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and quarter."""
    model = open_model(spark, data_dir)
    return products.best_sellers(model.lines, model.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share within each currency."""
    return cast_decimals_to_double(
        products.abc_classes(open_model(spark, data_dir).lines)
    )


def list_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's selling prices with the list price in effect at the time of sale."""
    product_versions = read_archive(spark, data_dir, PRODUCTS.archive)
    return cast_decimals_to_double(
        products.list_price_variance(
            open_model(spark, data_dir).lines, product_versions
        )
    )


def discount_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the increase in units per order line for each percentage point of discount, by category."""
    model = open_model(spark, data_dir)
    return products.discount_response(model.lines, model.products)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product, with confidence and lift."""
    return products.frequently_bought_together(open_model(spark, data_dir).lines)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent product itemsets with a minimum support of 0.1% of baskets."""
    return products.frequent_bundles(open_model(spark, data_dir).lines)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM) within each currency."""
    return cast_decimals_to_double(
        customers.rfm_scores(open_model(spark, data_dir).lines)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for customer cohorts grouped by first purchase month."""
    return customers.cohort_retention(open_model(spark, data_dir).lines)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into households by shared emails and addresses."""
    return customers.households(open_model(spark, data_dir).customers)


def return_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returns by month and reason, with turnaround time and policy compliance."""
    return returns.summary_by_reason(open_model(spark, data_dir).returns)


def return_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order return rate and time to return by order month."""
    model = open_model(spark, data_dir)
    return returns.rate_by_month(model.lines, model.returns)


def product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's return rate with its category's return rate."""
    model = open_model(spark, data_dir)
    return returns.rate_by_product(model.lines, model.returns, model.products)


def carrier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipment count, volume share and weekend volume by carrier and month."""
    return carriers.monthly_volume(open_model(spark, data_dir).shipments)


def carrier_sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each carrier's monthly on-time delivery against its SLA in days."""
    terms = CARRIER_TERMS.latest(read_archive(spark, data_dir, CARRIER_TERMS.archive))
    scans = read_archive(spark, data_dir, DELIVERY_SCANS)
    return carriers.sla_compliance(open_model(spark, data_dir).shipments, scans, terms)


def carrier_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days from order to first shipment report, by carrier and month."""
    return carriers.reporting_lag(
        read_archive(spark, data_dir, SHIPMENTS.bronze_archive)
    )


def carrier_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers by split-order rate, return rate and return reason."""
    model = open_model(spark, data_dir)
    return carriers.return_rates(model.shipments, model.returns)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer counts by category and month, with subtotals."""
    model = open_model(spark, data_dir)
    return estimates.distinct_buyers(model.lines, model.products)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and 30-day active customers from stored daily sketches."""
    sketches = Table(
        spark, Lakehouse.temporary(spark).path("gold", "buyer_sketches"), ["sales_date"]
    )
    sketches.merge(estimates.daily_buyer_sketches(open_model(spark, data_dir).lines))
    return estimates.active_customers(sketches.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by month and currency."""
    return estimates.order_value_quantiles(open_model(spark, data_dir).lines)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter product and customer IDs in the bronze order lines."""
    bronze = read_archive(spark, data_dir, ORDER_ITEMS.bronze_archive)
    return estimates.find_heavy_hitters(bronze, ["product_id", "customer_id"])
