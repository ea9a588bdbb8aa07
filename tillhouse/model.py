"""The gold-layer model used by reports: three fact tables and four master-data dimensions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dimensions import BRANDS, CATEGORIES, CUSTOMERS, PRODUCTS, Dimension
from tillhouse.facts import ORDER_ITEMS, RETURNS, SHIPMENTS, Feed
from tillhouse.sources.archive import read_archive


@dataclass(frozen=True)
class GoldModel:
    """Common interface to the gold tables, whether stored in a lakehouse or derived on the fly from an archive."""

    fact: Callable[[Feed], DataFrame]
    dimension: Callable[[Dimension], DataFrame]
    stored: Callable[[Feed], DataFrame]
    """Returns a fact table's stored source rows, used to detect hot keys without computing the fact table."""

    @classmethod
    def from_archive(cls, spark: SparkSession, data_dir: str) -> GoldModel:
        """Derive each table from its raw records, reading only the columns that a report uses."""
        read = cache(partial(read_archive, spark, data_dir))

        def read_bronze(feed: Feed) -> DataFrame:
            return read(feed.bronze_archive)

        def build_dimension(dimension: Dimension) -> DataFrame:
            return dimension.latest(read(dimension.archive)).selectExpr(
                *dimension.columns
            )

        return cls(
            lambda feed: feed.to_fact(read_bronze(feed)), build_dimension, read_bronze
        )

    @cached_property
    def lines(self) -> DataFrame:
        return self.fact(ORDER_ITEMS)

    @cached_property
    def shipments(self) -> DataFrame:
        return self.fact(SHIPMENTS)

    @cached_property
    def returns(self) -> DataFrame:
        return self.fact(RETURNS)

    @cached_property
    def categories(self) -> DataFrame:
        return self.dimension(CATEGORIES)

    @cached_property
    def brands(self) -> DataFrame:
        return self.dimension(BRANDS)

    @cached_property
    def products(self) -> DataFrame:
        return self.dimension(PRODUCTS)

    @cached_property
    def customers(self) -> DataFrame:
        return self.dimension(CUSTOMERS)
