"""Shipments feed: silver keeps the latest record per shipment, and gold adds the carrier group and weekend flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.facts.feed import Feed
from tillhouse.functions.cleaning import clean_label
from tillhouse.functions.dates import weekend_flag
from tillhouse.functions.parsing import parse_date

# Normalized names of the carriers that deliver domestically.
DOMESTIC_CARRIERS = ("ECOMEXPRESS", "DELHIVERY", "XPRESSBEES", "BLUEDART")

_COLUMNS = {
    "order_id": "bigint",
    "shipment_id": "bigint",
    "order_dt": "string",
    "carrier": "string",
}


def enrich(
    shipments: DataFrame, domestic: Sequence[str] = DOMESTIC_CARRIERS
) -> DataFrame:
    """Add the carrier group and flag weekend orders. Unknown carriers are classified as international."""
    carrier_group = F.when(F.col("carrier").isin(*domestic), "Domestic").otherwise(
        "International"
    )
    return shipments.withColumns(
        {"carrier_group": carrier_group, "is_weekend": weekend_flag("order_dt")}
    )


SHIPMENTS = Feed(
    name="order_shipments",
    bronze_archive="raw_shipments",
    changes_archive="shipment_changes",
    columns=_COLUMNS,
    key=("order_id", "shipment_id"),
    gold_key=("order_id", "shipment_id"),
    silver_month="order_dt",
    gold_month="order_dt",
    cleaning={"order_dt": parse_date, "carrier": clean_label},
    enrich=enrich,
    gold_columns=(*_COLUMNS, "carrier_group", "is_weekend"),
)
