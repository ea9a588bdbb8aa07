"""Run a streaming query as a finite, scheduled job using the ``availableNow`` trigger."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.sources import storage
from tillhouse.sources.tables import TransactionId, Table

BatchHandler = Callable[[DataFrame, TransactionId], None]
EMPTY_START_STEP = TransactionId("empty start")
# Marker directory created in a checkpoint once its stream has written output.
_HAS_OUTPUT_MARKER = "has_output"
log = logging.getLogger(__name__)


def require_output(checkpoint: str, table: Table) -> None:
    """Raise if the checkpoint has written output but its table is missing, as consumed input is never replayed."""
    if (
        storage.is_folder(table.spark, f"{checkpoint}/{_HAS_OUTPUT_MARKER}")
        and not table.exists()
    ):
        raise FileNotFoundError(
            f"{checkpoint} has consumed input, but {table.path} is missing: use a new checkpoint"
        )


def process_available_batches(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: BatchHandler,
    output_table: Table,
    mode: str = "append",
) -> None:
    """Process all new data since the last run with ``batch_handler``, then stop.

    Spark replays interrupted batches, so each batch gets a transaction ID that makes table writes idempotent.
    It includes the query ID as well as the batch ID, since batch IDs restart with a new checkpoint.
    If there is no input, an empty ``output_table`` is still created for downstream jobs.
    """
    spark = stream.sparkSession
    require_output(checkpoint, output_table)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        log.info("%s: loading batch %d", output_table.path, batch_id)
        batch_handler(
            batch,
            TransactionId(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            ),
        )
        storage.make_folder(spark, f"{checkpoint}/{_HAS_OUTPUT_MARKER}")

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    if not output_table.exists():
        batch_handler(spark.read.schema(stream.schema).parquet(), EMPTY_START_STEP)
