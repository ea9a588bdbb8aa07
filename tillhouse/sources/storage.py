"""Shared storage utilities: file system helpers and scratch space that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Cache = Callable[[DataFrame], DataFrame]
# Scratch folders created by ``materialize`` within the innermost ``keeping_last_step`` block.
_steps: ContextVar[list[str]] = ContextVar("steps")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, so these helpers access the same storage as Spark."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute, percent-encoded URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob, relative to that folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = file_system.globStatus(hadoop_path) or []
    return [
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    ]


def size_and_time(spark: SparkSession, *paths: str) -> tuple[int, int] | None:
    """Return the size in bytes and modification time in milliseconds of the first existing path, or None."""
    for path in paths:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        if file_system.exists(hadoop_path):
            status = file_system.getFileStatus(hadoop_path)
            return status.getLen(), status.getModificationTime()
    return None


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Publish a staged folder to its final path with a single rename."""
    file_system, source = _resolve_hadoop_path(spark, staged)
    _, target = _resolve_hadoop_path(spark, final)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise FileExistsError(
            f"cannot publish {final}: is another job writing the same table?"
        )


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", context.master):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the Spark application exits."""
    path = f"{get_checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, so it is computed only once.

    Unlike caching, this truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "step")
    _steps.get([]).append(folder)
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def keeping_last_step(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the block's intermediate ``materialize`` outputs, keeping only the last one as its result."""
    scratch_folders: list[str] = []
    token = _steps.set(scratch_folders)
    try:
        yield
    finally:
        _steps.reset(token)
        _steps.get([]).extend(scratch_folders[-1:])
        for folder in scratch_folders[:-1]:
            file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)


@contextmanager
def caching() -> Iterator[Cache]:
    """Yield a function that persists DataFrames until the context exits. Lost cache blocks are recomputed."""
    with ExitStack() as stack:

        def cache(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            return df.persist()

        yield cache
