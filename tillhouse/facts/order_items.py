"""Order lines feed: silver keeps the first record received for each line, and gold computes its amounts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.facts.feed import Feed
from tillhouse.functions.cleaning import (
    clean_channel,
    clean_coupon,
    clean_quantity,
    digits_only_number,
    signed_decimal_number,
)
from tillhouse.functions.dates import date_key
from tillhouse.functions.money import MONEY_TYPE

# Column renames from silver to gold.
GOLD_COLUMN_NAMES = {
    "order_id": "transaction_id",
    "item_seq": "seq_no",
    "dt": "transaction_date",
    "order_ts": "transaction_ts",
    "discount_pct": "discount_percent",
}
PRICING_COLUMNS = ("quantity", "unit_price", "discount_pct", "tax_amount")


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add gross, discount and net amounts to silver lines. Net is what the customer pays: gross - discount + tax.

    The discount is rounded to the cent, with ties away from zero. An amount is null if any operand is null.
    """
    return lines.selectExpr(
        "*",
        "quantity * unit_price AS gross_amount",
        "round(gross_amount * discount_pct * 0.01, 2) AS total_discount_amount",
        "gross_amount - total_discount_amount + tax_amount AS net_amount",
    )


def enrich(lines: DataFrame) -> DataFrame:
    """Add the amounts, date key and coupon flag to each line, and apply the gold column names."""
    derived_columns = {
        "date_id": date_key("dt"),
        "coupon_flag": F.expr("int(coupon_code IS NOT NULL)"),
    }
    return (
        with_amounts(lines)
        .withColumns(derived_columns)
        .withColumnsRenamed(GOLD_COLUMN_NAMES)
    )


ORDER_ITEMS = Feed(
    name="order_items",
    bronze_archive="raw_order_items",
    changes_archive="order_item_changes",
    columns={
        "order_id": "bigint",
        "item_seq": "int",
        "dt": "date",
        "order_ts": "timestamp_ntz",
        "customer_id": "bigint",
        "product_id": "bigint",
        "quantity": "string",
        "unit_price": "string",
        "unit_price_currency": "string",
        "discount_pct": "string",
        "tax_amount": MONEY_TYPE,
        "channel": "string",
        "coupon_code": "string",
    },
    key=("order_id", "item_seq"),
    gold_key=("transaction_id", "seq_no"),
    # Lines are never updated, so silver is append-only and needs no partitioning other than by commit.
    silver_month=None,
    gold_month="transaction_date",
    cleaning={
        "quantity": clean_quantity,
        "unit_price": digits_only_number,
        "discount_pct": digits_only_number,
        "channel": clean_channel,
        "coupon_code": clean_coupon,
    },
    enrich=enrich,
    # Gold fact table columns, in the order that downstream consumers expect.
    gold_columns=(
        "date_id",
        "transaction_date",
        "transaction_ts",
        "transaction_id",
        "customer_id",
        "seq_no",
        "product_id",
        "channel",
        "coupon_code",
        "coupon_flag",
        "unit_price_currency",
        "quantity",
        "unit_price",
        "gross_amount",
        "discount_percent",
        "total_discount_amount",
        "tax_amount",
        "net_amount",
    ),
    first_wins=True,
)

# Variant for shops that send corrections: the last record sent is kept, even if records arrive out of order,
# and prices keep their sign and cents. The silver schema is the same, so the gold job can read either table.
CORRECTED_ORDER_ITEMS = replace(
    ORDER_ITEMS,
    name="corrected_order_items",
    silver_month="order_ts",
    cleaning={
        **ORDER_ITEMS.cleaning,
        "unit_price": signed_decimal_number,
        "discount_pct": signed_decimal_number,
    },
    first_wins=False,
    sequence_by=("record_id",),
)
