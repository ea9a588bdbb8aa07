"""Snowflake schema dimensions. Each keeps only the latest version of a master record (SCD Type 1)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.facts.feed import ARRIVAL_ORDER
from tillhouse.functions.cleaning import clean_code, clean_email, trim_to_null
from tillhouse.functions.dates import date_key, to_day, weekend_flag
from tillhouse.operators.dedup import keep_last, all_not_null
from tillhouse.operators.grouping import reduce_per_key
from tillhouse.operators.joins import lookup_join, union_by_name


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table loaded from a master-data feed."""

    name: str
    archive: str
    columns: tuple[str, ...]
    """Column names. The first is the primary key."""
    cleaning: Mapping[str, Callable[[Column], Column]]
    """Cleaning rule per column. Other columns pass through unchanged."""
    grows: bool = False
    """Whether the table grows with business volume and is therefore range-partitioned by key."""

    @property
    def key(self) -> Sequence[str]:
        return self.columns[:1]

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest cleaned record per key by arrival order, including the arrival columns."""
        cleaned_df = df.withColumns(
            {name: rule(F.col(name)) for name, rule in self.cleaning.items()}
        )
        versions_df = cleaned_df.selectExpr(*self.columns, *ARRIVAL_ORDER).filter(
            all_not_null(*self.key)
        )
        return reduce_per_key(
            versions_df, self.key, lambda rows: keep_last(rows, self.key, ARRIVAL_ORDER)
        )


CATEGORIES = Dimension(
    name="dim_categories",
    archive="raw_categories",
    columns=("category_code", "category_name"),
    cleaning={"category_code": clean_code, "category_name": trim_to_null},
)
BRANDS = Dimension(
    name="dim_brands",
    archive="raw_brands",
    columns=("brand_code", "brand_name", "category_code"),
    cleaning={
        "brand_code": clean_code,
        "brand_name": trim_to_null,
        "category_code": clean_code,
    },
)
PRODUCTS = Dimension(
    name="dim_products",
    archive="raw_products",
    columns=("product_id", "sku", "price", "category_code", "brand_code"),
    cleaning={"sku": clean_code, "category_code": clean_code, "brand_code": clean_code},
)
CUSTOMERS = Dimension(
    name="dim_customers",
    archive="raw_customers",
    columns=("customer_id", "email", "shipping_address", "country", "registered_at"),
    cleaning={
        "email": clean_email,
        "shipping_address": trim_to_null,
        "country": clean_code,
    },
    grows=True,
)
DIMENSIONS = (CATEGORIES, BRANDS, PRODUCTS, CUSTOMERS)
# Delivery SLA in days for each carrier. Used only by the service-level report.
CARRIER_TERMS = Dimension(
    name="carrier_terms",
    archive="raw_carrier_terms",
    columns=("carrier", "agreed_days"),
    cleaning={"carrier": clean_code},
)


def with_category_known(brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_known``. It is computed at read time because a category may be loaded after its brands."""
    lookup_df = categories.select("category_code", F.lit(True).alias("category_known"))
    joined_df = lookup_join(brands, lookup_df, ["category_code"]).fillna(
        {"category_known": False}
    )
    return joined_df.select(*brands.columns, "category_known")


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Return the calendar dimension attributes for a date column. All are null for a null date."""
    return {
        "date_key": date_key(date_col),
        "calendar_date": F.col(date_col),
        "year": F.year(date_col),
        "month": F.month(date_col),
        "quarter": F.quarter(date_col),
        "day_of_week": F.weekday(date_col) + 1,
        "is_weekend": F.when(all_not_null(date_col), weekend_flag(date_col)),
    }


def build_calendar(
    lines: DataFrame, shipments: DataFrame, returns: DataFrame
) -> DataFrame:
    """Build the calendar dimension, with one row per day from the earliest to the latest fact date."""
    date_sources = [
        (lines, "transaction_date"),
        (shipments, "order_dt"),
        (returns, "order_dt"),
        (returns, "return_ts"),
    ]
    dates_df = union_by_name(
        [df.select(to_day(column).alias("day")) for df, column in date_sources]
    )
    date_spine_df = dates_df.agg(
        F.sequence(F.min("day"), F.max("day")).alias("days")
    ).select(F.explode("days").alias("day"))
    return date_spine_df.withColumns(calendar_attributes("day")).drop("day")
