"""Execution helpers for the corpus operators: checkpointing, join strategies and Arrow tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    estimated_bytes,
    fits_broadcast,
    key_hash,
    salted_join,
)
from tillhouse.session import configured
from tillhouse.sources import storage

SLICE_BYTES = 1 << 20
SMALL_TASK_BYTES = 4 << 20
HOT_KEY_ROWS = 1000
MAX_HOT_KEYS = 1000

_STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are unused once a step is materialised, so clean them up to keep only one step's shuffle on disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared checkpoint directory, so that the result survives executor loss."""
    with configured(rows.sparkSession, _STEP_SETTINGS):
        return storage.materialize(rows)


def collect_as_arrow(rows: DataFrame) -> pa.Table:
    """Collect ``rows`` using a fresh plan, so shuffle files are freed immediately. The caller must bound the size."""
    with configured(rows.sparkSession, _STEP_SETTINGS):
        return rows.select("*").toArrow()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small for its scan to use every core. Larger inputs are returned unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if estimated_bytes(rows) < parallelism * SMALL_TASK_BYTES
        else rows
    )


def shuffle_hash_join(
    rows: DataFrame, build_side: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join wide rows to a narrow ``build_side`` with one row per key, without sorting the wide side.

    The build side grows with the corpus, so it is never broadcast and the plan is the same at every scale.
    """
    return rows.join(build_side.hint("shuffle_hash"), list(on), how)


def skew_join(
    rows: DataFrame, groups: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a materialised group summary. Broadcast it if it fits; otherwise salt keys with a high ``count``."""
    if fits_broadcast(groups):
        return rows.join(F.broadcast(groups), list(on), how)
    largest_groups = (
        groups.filter(F.col("count") >= HOT_KEY_ROWS)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = [key for (key,) in largest_groups.selectExpr(key_hash(on)).collect()]
    return salted_join(rows, groups, on, hot_keys, how)


def map_batches(
    rows: DataFrame,
    task: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply ``task`` with ``mapInArrow``."""
    _ship_package(rows.sparkSession)
    return rows.mapInArrow(task, schema)


def map_slices(
    rows: DataFrame,
    payload_col: str,
    task: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``task`` to slices of whole rows, each holding about ``SLICE_BYTES`` of ``payload_col``."""
    return map_batches(
        rows, lambda batches: map(task, slice_batches(batches, payload_col)), schema
    )


def map_shards(
    rows: DataFrame, task: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``task`` to the rows of each ``shard``. The caller must bound the shard size."""
    _ship_package(rows.sparkSession)
    return rows.groupBy("shard").applyInArrow(lambda shard: task(shard), schema)


def sum_counts(
    texts: DataFrame, count_fn: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Sum the length-``size`` count arrays of all ``text`` slices, pre-aggregating per partition before the shuffle."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["text"]) for batch in slice_batches(batches, "text")),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    partial_counts = map_batches(
        texts.select("text"), sum_partition, "cell long, count long"
    )
    sparse_totals = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sparse_totals["cell"].to_numpy()] = sparse_totals["count"].to_numpy()
    return totals


def slice_batches(
    batches: Iterable[pa.RecordBatch], payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, so that a task's working memory does not depend on Spark's batch size."""
    for batch in batches:
        sizes = pc.binary_length(batch[payload_col]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)


def _ship_package(spark: SparkSession) -> None:
    """Ship the library's source to the executors once per SparkContext, so it does not need to be installed there."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{storage.create_scratch_folder(spark, 'code')}/{package_dir.name}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.to_absolute_uri(spark, path))
    _contexts_with_package.add(spark.sparkContext)
