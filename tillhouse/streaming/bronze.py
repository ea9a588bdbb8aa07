"""Landing-to-bronze ingestion: load each CSV file once, cast it to a fixed schema and add lineage columns."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_now
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.merge import INSERT_ONLY
from tillhouse.operators.rescue import header_indices, fit_to_schema
from tillhouse.sources import landing, storage
from tillhouse.sources.tables import TransactionId, Table
from tillhouse.streaming.runner import (
    EMPTY_START_STEP,
    process_available_batches,
    require_output,
)

MAX_FILES = 20_000
# Metadata columns that bronze adds to the feed's schema.
LINEAGE_COLUMNS = (
    "record_id",
    "rescued_count",
    "rescued_data",
    "file_path",
    "landed_at",
    "ingested_at",
)
_NEXT_RECORD_ID_KEY = "next_record_id"
_FILE_STATUS_SQL = f"""CASE
    WHEN NOT endswith(file_path, '{landing.SUFFIX}') THEN 'skipped'
    WHEN header IS NULL THEN 'empty'
    WHEN data_rows = 0 THEN 'header_only'
    ELSE 'loaded'
END"""


def ingest_files(
    spark: SparkSession,
    columns: Mapping[str, str],
    folder: str,
    bronze_path: str,
    checkpoint: str,
    ledger_path: str | None = None,
    max_files: int = MAX_FILES,
    archive: str | None = None,
) -> Table:
    """Append new files from a feed's landing ``folder`` to bronze, up to ``max_files`` per micro-batch.

    ``columns`` maps the expected header names to their types. Each row gets a ``record_id`` that increases with
    its line number, plus its source file and its landing and ingestion timestamps. If ``ledger_path`` is set,
    files are also recorded in a ledger. If ``archive`` is set, ingested files are moved there to keep listing
    the landing folder fast. Each file is ingested only once, even if the checkpoint is reset.
    """
    bronze = Table(spark, bronze_path, change_feed=True)
    root_uri = storage.to_absolute_uri(spark, folder).rpartition("/")[0]
    ledger = _ledger_table(spark, ledger_path) if ledger_path else None

    def ingest_batch(lines: DataFrame, txn_id: TransactionId) -> None:
        numbered_lines = landing.number_lines(lines)
        first_id = bronze.head().marks.get(_NEXT_RECORD_ID_KEY, 0)
        with storage.caching() as cache:
            all_blocks = landing.with_file_metadata(
                landing.index_blocks(numbered_lines), root_uri
            )
            new_blocks = _exclude_ingested_files(
                cache(all_blocks) if ledger else all_blocks, bronze, ledger, txn_id
            )
            blocks = cache(
                _assign_block_start_ids(new_blocks, first_id).withColumn(
                    "slots", header_indices(columns)
                )
            )
            row_count = blocks.agg(sum_or_zero("data_rows")).first()[0]
            records = fit_to_schema(
                landing.parse_records(numbered_lines, blocks), columns
            ).selectExpr(
                "first_id + offset AS record_id",
                "typed.*",
                "rescued_count",
                "rescued_data",
                "file_path",
                "modified_at AS landed_at",
            )
            bronze.append(
                records.withColumn("ingested_at", utc_now()),
                txn_id,
                {_NEXT_RECORD_ID_KEY: first_id + row_count},
            )
            if ledger:
                _insert_ledger_entries(ledger, all_blocks, txn_id)

    storage.make_folder(spark, folder)
    unread_file_tracker = (
        _track_unread_files(ledger, folder, root_uri, checkpoint, archive)
        if ledger
        else nullcontext()
    )
    with landing.csv_read_settings(spark), unread_file_tracker:
        process_available_batches(
            landing.stream_lines(spark, folder, max_files, archive),
            checkpoint,
            ingest_batch,
            bronze,
        )
    return bronze


def update_file_ledger(
    spark: SparkSession,
    landing_root: str,
    ledger_path: str,
    checkpoint: str,
    max_files: int = MAX_FILES,
) -> Table:
    """Record every new landing zone file in the ledger, whether or not a job ingests its feed."""
    ledger = _ledger_table(spark, ledger_path)
    root_uri = storage.to_absolute_uri(spark, landing_root)

    def record_files(lines: DataFrame, txn_id: TransactionId) -> None:
        _insert_ledger_entries(
            ledger,
            landing.with_file_metadata(
                landing.index_blocks(landing.number_lines(lines)), root_uri
            ),
            txn_id,
        )

    storage.make_folder(spark, landing_root)
    with landing.csv_read_settings(spark), _track_unread_files(
        ledger, landing_root, root_uri, checkpoint
    ):
        process_available_batches(
            landing.stream_lines(spark, landing_root, max_files),
            checkpoint,
            record_files,
            ledger,
        )
    return ledger


def _exclude_ingested_files(
    blocks: DataFrame, bronze: Table, ledger: Table | None, txn_id: TransactionId
) -> DataFrame:
    """Exclude files ingested under an earlier checkpoint, using the ledger if it is complete and bronze otherwise."""
    prior_txns = [
        TransactionId(*entry)
        for entry in bronze.head().steps.items()
        if entry[0] not in (txn_id.writer, EMPTY_START_STEP.writer)
    ]
    if not prior_txns:
        return blocks
    lookup_table = (
        ledger if ledger and all(map(ledger.head().includes, prior_txns)) else bronze
    )
    return blocks.join(
        lookup_table.read().select("file_path").distinct(), "file_path", "left_anti"
    )


def _assign_block_start_ids(blocks: DataFrame, first_id: int) -> DataFrame:
    """Assign each block's ``first_id`` in arrival order. Only blocks are sorted, not individual lines."""
    arrival_window = Window.partitionBy("feed").orderBy(
        "modified_at", "file_path", "block"
    )
    cumulative_rows = F.sum("data_rows").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return blocks.withColumn(
        "first_id", cumulative_rows - F.col("data_rows") + first_id
    )


def _ledger_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, ["file_path"])


def _insert_ledger_entries(
    ledger: Table, blocks: DataFrame, txn_id: TransactionId | None = None
) -> None:
    """Insert one row for each file in ``blocks`` that is not already in the ledger."""
    file_columns = ["file_path", "feed", "modified_at", "size_bytes"]
    files = blocks.groupBy(*file_columns, "header").agg(
        F.sum("data_rows").alias("data_rows")
    )
    ledger.merge(
        files.selectExpr(
            *file_columns, f"{_FILE_STATUS_SQL} AS status", "data_rows", "header"
        ),
        INSERT_ONLY,
        txn_id,
    )


@contextmanager
def _track_unread_files(
    ledger: Table,
    folder: str,
    root_uri: str,
    checkpoint: str,
    archive: str | None = None,
) -> Iterator[None]:
    """Wrap a streaming run and record files that produced no lines (empty or non-CSV files) in the ledger.

    The folder is listed before the run so that a file arriving mid-run is not misclassified as empty.
    """
    spark = ledger.spark
    require_output(checkpoint, ledger)
    listed_files = landing.with_file_metadata(
        landing.list_files(spark, folder).withColumn("modified_millis", F.lit(0)),
        root_uri,
    )
    yield
    with storage.caching() as cache:
        unread_files = cache(
            landing.stat_files(
                listed_files.join(ledger.read(), "file_path", "left_anti"),
                folder,
                archive,
            )
        )
        if unread_files.count():
            empty_file_defaults = {
                "header": F.lit(None).cast("array<string>"),
                "data_rows": F.lit(0).cast("long"),
            }
            _insert_ledger_entries(
                ledger,
                landing.with_file_metadata(
                    unread_files.withColumns(empty_file_defaults), root_uri
                ),
            )
