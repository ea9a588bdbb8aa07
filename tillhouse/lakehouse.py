"""Storage layout and scheduled job orchestration for a lakehouse under a single root.

::

    landing/<feed>/        CSV files delivered by the source systems
    loaded/                ingested files, if archiving is enabled
    bronze/<feed>/         every delivered record, typed, with rescued data
    silver/<feed>/         one cleaned row per business key
    gold/<feed>/           fact tables; also gold/dim_* and gold/daily_summary
    live/<name>/           aggregates and alerts updated incrementally from the feeds
    ledger/<feed>/         one row per landed file
    quarantine/<feed>/     records without a business key
    schemas/<feed>/        inferred schema of a feed that does not declare one
    checkpoints/<layer>/<feed>/
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dimensions import (
    BRANDS,
    CATEGORIES,
    DIMENSIONS,
    Dimension,
    build_calendar,
    with_category_known,
)
from tillhouse.facts import FEEDS, ORDER_ITEMS, Feed
from tillhouse.functions.money import sum_or_zero
from tillhouse.jobs.backfill import build_baseline
from tillhouse.jobs.inference import get_or_infer_columns
from tillhouse.jobs.repairs import quarantine
from tillhouse.jobs.summary import refresh_summary_from_gold
from tillhouse.model import GoldModel
from tillhouse.operators.joins import union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources import storage
from tillhouse.sources.archive import archive_path
from tillhouse.sources.landing import csv_read_settings
from tillhouse.sources.tables import Table
from tillhouse.streaming.bronze import MAX_FILES, ingest_files
from tillhouse.streaming.gold import gold_table, load_gold
from tillhouse.streaming.runner import BatchHandler
from tillhouse.streaming.silver import load_dimension, load_silver, silver_table

LAYERS = ("bronze", "silver", "gold", "live", "ledger", "quarantine")


@dataclass(frozen=True)
class Lakehouse:
    """Runs jobs against the table and checkpoint paths under ``root``. All methods are safe to retry on failure."""

    spark: SparkSession
    root: str
    max_files: int = MAX_FILES
    """Maximum number of landed files per bronze batch."""
    max_bytes: int | None = None
    """Maximum input bytes per silver or gold batch; by default, a batch loads all new data."""
    audited: bool = True
    """Whether loads also write the file ledger and quarantine tables, which ``control_counts`` reads."""
    archive_loaded: bool = False
    """Whether to move ingested files to ``loaded/``, so that listing the landing zone does not slow down over time."""

    @classmethod
    def temporary(cls, spark: SparkSession, audited: bool = False) -> Lakehouse:
        """Create an empty lakehouse in shared scratch space that lasts until the application ends."""
        return cls(
            spark, storage.create_scratch_folder(spark, "lakehouse"), audited=audited
        )

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, layer: str, name: str) -> str:
        return f"{self.root}/checkpoints/{layer}/{name}"

    def output(self, layer: str, name: str) -> tuple[str, str]:
        """Return the table path and checkpoint path of an incremental job."""
        return self.path(layer, name), self.checkpoint(layer, name)

    def table(self, layer: str, name: str) -> Table:
        """Return a handle for reading a table's rows or change feed."""
        return Table(self.spark, self.path(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def ingest(self, feed: Feed) -> Table:
        """Ingest a feed's landed files into bronze."""
        return self._ingest(
            feed.name,
            feed.columns,
            self.path("ledger", feed.name) if self.audited else None,
        )

    def ingest_undeclared(self, name: str) -> Table | None:
        """Ingest an undeclared feed into bronze. Its schema is inferred once; later drift goes to rescued data.

        Returns ``None`` until the feed's first file with a header has landed.
        """
        landing_path = self.path("landing", name)
        storage.make_folder(self.spark, landing_path)
        columns = get_or_infer_columns(
            self.spark, landing_path, self.path("schemas", name)
        )
        return self._ingest(name, columns) if columns else None

    def _ingest(
        self, name: str, columns: Mapping[str, str], ledger_path: str | None = None
    ) -> Table:
        landing_path = self.path("landing", name)
        output_paths = self.output("bronze", name)
        archive_dir = f"{self.root}/loaded" if self.archive_loaded else None
        return ingest_files(
            self.spark,
            columns,
            landing_path,
            *output_paths,
            ledger_path,
            self.max_files,
            archive_dir,
        )

    def refine(self, feed: Feed, audits: Sequence[BatchHandler] = ()) -> Table:
        """Load bronze into silver. ``audits`` are called with each bronze batch after it is merged."""
        if self.audited:
            audits = [
                *audits,
                partial(quarantine, feed, self.path("quarantine", feed.name)),
            ]
        bronze_path = self.path("bronze", feed.name)
        output_paths = self.output("silver", feed.name)
        return load_silver(
            self.spark,
            feed,
            bronze_path,
            *output_paths,
            audits=audits,
            max_bytes=self.max_bytes,
        )

    def publish(self, feed: Feed) -> Table:
        """Load silver into gold."""
        silver_path = self.path("silver", feed.name)
        output_paths = self.output("gold", feed.name)
        return load_gold(self.spark, feed, silver_path, *output_paths, self.max_bytes)

    def load(self, feed: Feed) -> Table:
        """Load one feed's new files through bronze, silver and gold in sequence."""
        self.ingest(feed)
        self.refine(feed)
        return self.publish(feed)

    def backfill(self, feed: Feed) -> Table:
        """Run an initial load that builds gold month by month, so a failure loses at most one month's work."""
        if feed.silver_month is None:
            raise ValueError(
                f"{feed.name} is not stored by month: load its history with max_bytes instead"
            )
        gold = gold_table(self.spark, feed, self.path("gold", feed.name))
        self.ingest(feed)
        build_baseline(feed, self.refine(feed), gold)
        return gold

    def summarize(self) -> Table:
        """Create or refresh the daily summary."""
        return refresh_summary_from_gold(
            self.table("gold", ORDER_ITEMS.name), self.path("gold", "daily_summary")
        )

    def run(self, feeds: Sequence[Feed] = FEEDS) -> None:
        """Run the scheduled pipeline: load the independent feeds concurrently, then refresh the summary."""
        with csv_read_settings(self.spark):
            run_concurrently(self.spark, self.load, feeds)
        if ORDER_ITEMS in feeds:
            self.summarize()

    def compact(self, min_folders: int = 8) -> None:
        """Compact the silver and gold month partitions that daily loads have fragmented across many folders."""
        tables = [
            gold_table(self.spark, feed, self.path("gold", feed.name)) for feed in FEEDS
        ]
        tables += [
            silver_table(self.spark, feed, self.path("silver", feed.name))
            for feed in FEEDS
        ]
        for table in tables:
            if table.month_of and table.exists():
                table.compact(min_folders)

    def load_masters(
        self, data_dir: str, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> None:
        """Merge new master data records from an archive into their dimension tables."""

        def load_from_archive(dimension: Dimension) -> Table:
            source_path = archive_path(data_dir, dimension.archive)
            return load_dimension(
                self.spark, dimension, source_path, *self.output("gold", dimension.name)
            )

        run_concurrently(self.spark, load_from_archive, dimensions)

    def load_dimensions(self, data_dir: str) -> None:
        """Load all master data from an archive and rebuild the date dimension to cover the stored facts."""
        self.load_masters(data_dir)
        self.write_calendar(self.model())

    def write_calendar(self, model: GoldModel) -> Table:
        table = Table(self.spark, self.path("gold", "dim_date"), ["date_key"])
        table.overwrite(build_calendar(model.lines, model.shipments, model.returns))
        return table

    def model(self) -> GoldModel:
        """Return a reporting model backed by the stored gold tables."""
        return GoldModel(
            fact=lambda feed: self.read("gold", feed.name),
            dimension=lambda dimension: self.read("gold", dimension.name).select(
                *dimension.columns
            ),
            stored=lambda feed: self.read("gold", feed.name),
        )

    def checked_brands(self) -> DataFrame:
        """Return the stored brands with a flag for whether their category exists in the category dimension."""
        return with_category_known(self.model().brands, self.model().categories)

    def tables(self) -> dict[str, Table]:
        """Return all stored tables, keyed by ``<layer>_<name>``."""
        folders = sorted(
            storage.glob_paths(self.spark, self.root, f"{{{','.join(LAYERS)}}}/*")
        )
        tables_by_name = {
            folder.replace("/", "_"): self.table(*folder.split("/"))
            for folder in folders
        }
        return {name: table for name, table in tables_by_name.items() if table.exists()}

    def register_views(self) -> list[str]:
        """Register each stored table as a Spark SQL temporary view and return the view names."""
        views = {name: table.read() for name, table in self.tables().items()}
        if {f"gold_{BRANDS.name}", f"gold_{CATEGORIES.name}"} <= views.keys():
            views[f"gold_{BRANDS.name}"] = self.checked_brands()
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)

    def superseded_folders(self, grace: timedelta) -> list[str]:
        """List folders that no table or side table has referenced within ``grace``. Deletion is left to the caller."""
        tables = list(self.tables().values())
        side_paths = [
            f"{table.path}/{name}"
            for table in tables
            for name in storage.glob_paths(self.spark, table.path, "*")
        ]
        tables += [
            Table(self.spark, path)
            for path in side_paths
            if "=" not in path.rpartition("/")[2]
        ]
        return [
            folder for table in tables for folder in table.superseded_folders(grace)
        ]

    def control_counts(self) -> DataFrame:
        """Return each feed's file count and row counts per layer."""
        row_count = F.count("*")

        def count_by_layer(feed: Feed) -> DataFrame:
            measures = {
                "ledger": [
                    F.count_if(F.col("status") != "skipped").alias("file_count")
                ],
                "bronze": [
                    row_count.alias("bronze_rows"),
                    F.count_if(F.col("rescued_count") > 0).alias("rescued_rows"),
                ],
                "quarantine": [row_count.alias("rejected_rows")],
                "silver": [row_count.alias("silver_rows")],
                "gold": [
                    row_count.alias("gold_rows"),
                    F.count_distinct(feed.gold_key[0]).alias("gold_orders"),
                ],
            }
            layer_counts = [
                self.read(layer, feed.name).agg(*columns)
                for layer, columns in measures.items()
            ]
            return union_by_name(layer_counts).select(
                F.lit(feed.name).alias("feed"), "*"
            )

        counts = union_by_name([count_by_layer(feed) for feed in FEEDS])
        return counts.groupBy("feed").agg(
            *(sum_or_zero(name).alias(name) for name in counts.columns[1:])
        )


def open_model(spark: SparkSession, folder: str) -> GoldModel:
    """Open the stored gold model if ``folder`` is a lakehouse root; otherwise derive it from the archive there."""
    lake = Lakehouse(spark, folder)
    return (
        lake.model()
        if storage.is_folder(spark, f"{folder}/gold")
        else GoldModel.from_archive(spark, folder)
    )
