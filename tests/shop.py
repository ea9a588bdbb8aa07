"""Sample retail data with four orders, small enough to verify every report by hand."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tests.support import parse_table
from tillhouse.dimensions import BRANDS, CATEGORIES, CUSTOMERS, PRODUCTS
from tillhouse.facts import ORDER_ITEMS, RETURNS, SHIPMENTS
from tillhouse.model import GoldModel

# Silver tables. The order items have net amounts of 180, 20, 100, 300, null and 50.
TABLES = {
    ORDER_ITEMS.name: (
        "order_id long, item_seq int, dt date, customer_id long, product_id long, quantity int, "
        "unit_price decimal(18,2), discount_pct decimal(18,2), tax_amount decimal(18,2), unit_price_currency string, "
        "channel string, coupon_code string, order_ts timestamp_ntz",
        """
        1 1 2025-01-10 7 100 2 100 10 0  INR web save -
        1 2 2025-01-10 7 200 1 20  0  0  INR web save -
        2 1 2025-01-20 7 100 1 180 50 10 INR web save -
        3 1 2025-03-05 8 100 3 100 0  0  INR app -    -
        3 2 2025-03-05 8 100 - 100 0  0  INR app -    -
        4 1 -          - 999 1 50  0  0  USD app -    -
        """,
    ),
    SHIPMENTS.name: (
        "order_id long, shipment_id long, order_dt date, carrier string",
        """
        1 1 2025-01-10 BLUEDART
        1 2 2025-01-11 BLUEDART
        1 3 2025-01-10 DHL
        2 1 2025-01-20 BLUEDART
        9 1 2025-01-29 BLUEDART
        9 2 -          -
        """,
    ),
    RETURNS.name: (
        "order_id long, return_ts timestamp_ntz, order_dt date, reason string, return_id long, product_id long, "
        "refund_amount decimal(18,2)",
        """
        1 2025-01-25T23:59:59 2025-01-10 SIZE   1 100 100
        1 2025-01-26T00:00:00 2025-01-10 SIZE   2 100 100
        1 2025-02-01T08:00:00 -          BROKEN 3 200 20
        3 2025-03-06T08:00:00 2025-03-05 BROKEN 4 100 30
        8 2025-03-06T09:00:00 2025-03-09 BROKEN 5 -   5
        """,
    ),
    PRODUCTS.name: (
        "product_id long, sku string, category_code string, brand_code string",
        "100 A T X\n200 B T Y",
    ),
    BRANDS.name: (
        "brand_code string, brand_name string, category_code string",
        "X Xeno GONE",
    ),
    CATEGORIES.name: ("category_code string, category_name string", "T Toys"),
    CUSTOMERS.name: ("customer_id long, country string", "7 IN"),
}


def make_sample_model(spark: SparkSession) -> GoldModel:
    silver_tables = {
        name: parse_table(spark, *table_spec) for name, table_spec in TABLES.items()
    }
    return GoldModel(
        fact=lambda feed: feed.to_gold(silver_tables[feed.name]),
        dimension=lambda dimension: silver_tables[dimension.name],
        stored=lambda feed: silver_tables[feed.name],
    )
