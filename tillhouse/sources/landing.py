"""The landing zone: one folder per feed, into which the source systems drop CSV files.

Files are read as lines of text so that large files can be split across tasks; each line is then joined to its
file's header. Files must appear atomically, for example by being renamed from ``.csv.tmp``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager
from pathlib import PurePosixPath
from urllib.parse import quote, unquote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.csv_text import first_line, split_fields, split_lines
from tillhouse.functions.dates import utc_from_micros
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.session import configured
from tillhouse.sources import storage
from tillhouse.sources.readers import UNLIMITED_FILE_AGE

SUFFIX = ".csv"
# A restored file is named "<landing time in microseconds>@<percent-encoded original path>". A name too long for
# the file system is split into nested path segments, each starting with "@".
_RESTORED_PATH_PATTERN = r"/(-?[0-9]{1,18})@([^/]*(?:/@[^/]*)*)\z"
_MAX_NAME_LENGTH = 200
_FILE_STATS_SCHEMA = "location string, size_bytes long, modified_millis long"


def restore_files(files: DataFrame, landing_root: str) -> None:
    """Write archived files (``feed``, ``file_path``, ``modified_at``, ``file_text``) to their landing folders.

    Object stores cannot backdate a file, so its original path and modification time are encoded in its name.
    Executors write to a hidden temporary file and then rename it, which makes task retries idempotent.
    """
    root_uri = storage.to_absolute_uri(files.sparkSession, landing_root)

    def encode_path(path: str) -> str:
        encoded = quote(path, safe="")
        segment_ends = reversed(range(len(encoded), 0, -_MAX_NAME_LENGTH))
        return "/@".join(
            encoded[max(end - _MAX_NAME_LENGTH, 0) : end] for end in segment_ends
        )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(root_uri)
        for batch in batches:
            for feed, path, modified_at, text in zip(*batch.columns):
                target = f"{root}/{encode_path(feed.as_py())}/{modified_at.value}@{encode_path(path.as_py())}"
                folder = target.rpartition("/")[0]
                file_system.create_dir(folder)
                temp_path = f"{folder}/.{uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(text.as_py().encode())
                file_system.move(temp_path, target)
            yield pa.record_batch({"files": [batch.num_rows]})

    parallelism = files.sparkSession.sparkContext.defaultParallelism
    repartitioned = files.select(
        "feed", "file_path", "modified_at", "file_text"
    ).repartition(parallelism, "file_path")
    repartitioned.mapInArrow(write_files, "files bigint").write.format("noop").mode(
        "append"
    ).save()


def csv_read_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for parsing a large number of mostly small files."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    settings = {
        # Lines are numbered in one scan and read in another, so file splits must match even if executors are lost.
        "spark.sql.files.minPartitionNum": parallelism,
        # By default Spark runs one listing task per file in a batch, then reads at most 32 files per task.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.files.openCostInBytes": "8k",
        # Generated code for casting a wide record can exceed the JVM's method size limit for JIT compilation.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Archive loaded files synchronously, since a bounded job would not wait for a background cleaner thread.
        "spark.sql.streaming.fileSource.cleaner.numThreads": "0",
    }
    return configured(spark, settings)


def stream_lines(
    spark: SparkSession, folder: str, max_files: int, archive: str | None = None
) -> DataFrame:
    """Stream the non-empty lines of new CSV files under ``folder``.

    If ``archive`` is set, Spark moves each completed batch's files there when it starts the next batch.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge=UNLIMITED_FILE_AGE
    )
    return _read_lines(
        (
            reader.options(cleanSource="archive", sourceArchiveDir=archive)
            if archive
            else reader
        ),
        folder,
    )


def _read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    raw_lines = reader.text(
        folder, lineSep="\n", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    return raw_lines.filter("value NOT IN ('', '\\r')").selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_size AS size_bytes",
        "unix_millis(_metadata.file_modification_time) AS modified_millis",
        "_metadata.file_block_start AS block",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a ``position`` column that numbers lines consecutively within each file block."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def index_blocks(numbered_lines: DataFrame) -> DataFrame:
    """Return one row per file block with the file's ``header``, first ``data_position`` and ``data_rows`` count."""
    blocks = numbered_lines.groupBy(
        "uri", "size_bytes", "modified_millis", "block"
    ).agg(
        F.min("position").alias("position"),
        F.count("*").alias("lines"),
        F.min_by("line", "position").alias("line"),
    )
    file_window = Window.partitionBy("uri").orderBy("block")
    header_lines = (F.row_number().over(file_window) == 1).cast("int")
    return blocks.select(
        "uri",
        location("uri").alias("location"),
        "size_bytes",
        "modified_millis",
        "block",
        F.first("line").over(file_window).alias("header"),
        (F.col("position") + header_lines).alias("data_position"),
        (F.col("lines") - header_lines).alias("data_rows"),
    ).withColumn("header", split_fields(F.col("header")))


def parse_records(numbered_lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Parse each data line into ``fields``, adding its block's metadata and its row ``offset`` within the block."""
    return (
        lookup_join(
            numbered_lines.drop("size_bytes", "modified_millis"),
            blocks,
            ["uri", "block"],
            "inner",
        )
        .filter("position >= data_position")
        .withColumns(
            {
                "offset": F.expr("position - data_position"),
                "fields": split_fields(F.col("line")),
            }
        )
    )


def location(uri: Column | str) -> Column:
    """Strip the scheme and host from a file URI, since Spark components format them inconsistently."""
    return F.regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")


def with_file_metadata(files: DataFrame, root_uri: str) -> DataFrame:
    """Add ``feed``, ``file_path`` and ``modified_at``, derived from ``location`` and ``modified_millis``."""

    def decode_path(path: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
        )

    depth = urlsplit(root_uri).path.rstrip("/").count("/")
    rel_path = decode_path(F.regexp_replace("location", rf"\A(/[^/]*){{{depth}}}/", ""))
    folder = F.substring_index(rel_path, "/", 1)
    is_restored = rel_path.rlike(_RESTORED_PATH_PATTERN)
    original_path = decode_path(
        F.replace(F.regexp_extract(rel_path, _RESTORED_PATH_PATTERN, 2), F.lit("/@"))
    )
    micros = F.coalesce(
        F.regexp_extract(rel_path, _RESTORED_PATH_PATTERN, 1).try_cast("bigint"),
        F.col("modified_millis") * 1000,
    )
    return files.withColumns(
        {
            "feed": F.when(is_restored, decode_path(folder)).otherwise(folder),
            "file_path": F.when(is_restored, original_path).otherwise(rel_path),
            "modified_at": utc_from_micros(micros),
        }
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``uri`` and ``location`` of every file under ``folder``, including empty files that scans omit.

    Executors list the folders breadth-first. Falls back to Spark's file listing if Arrow cannot open the store.
    """
    root_uri = _arrow_uri(spark, folder)
    if not root_uri:
        uris = pa.array(
            spark.read.text(folder, recursiveFileLookup=True).inputFiles(), pa.string()
        )
        return spark.createDataFrame(pa.table({"uri": uris})).withColumn(
            "location", location("uri")
        )

    def is_visible(name: str) -> bool:
        """Return whether the name is visible to Spark's readers. Skipped files must not be mistaken for empty ones."""
        is_hidden = (
            name.startswith(".")
            or name.endswith("._COPYING_")
            or (name.startswith("_") and "=" not in name)
        )
        return not is_hidden or name.startswith(("_metadata", "_common_metadata"))

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(root_uri)
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = file_system.get_file_info(
                FileSelector(root + unquote(parent), allow_not_found=True)
            )
            if visible := [entry for entry in entries if is_visible(entry.base_name)]:
                paths = [f"{parent}/{quote(entry.base_name)}" for entry in visible]
                folder_flags = [entry.type == FileType.Directory for entry in visible]
                yield pa.record_batch({"path": paths, "is_folder": folder_flags})

    levels = []
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    with storage.keeping_last_step(spark):
        while not levels or not levels[-1].filter("is_folder").isEmpty():
            levels.append(
                storage.materialize(
                    folders.mapInArrow(list_children, "path string, is_folder boolean")
                )
            )
            folders = (
                levels[-1]
                .filter("is_folder")
                .repartition(spark.sparkContext.defaultParallelism)
            )
        uri = F.concat(F.lit(root_uri.rstrip("/")), "path").alias("uri")
        return storage.materialize(
            union_by_name(levels)
            .filter("NOT is_folder")
            .select(uri, location(uri).alias("location"))
        )


def stat_files(files: DataFrame, folder: str, archive: str | None = None) -> DataFrame:
    """Return the ``location``, ``size_bytes`` and ``modified_millis`` of files listed under ``folder``.

    Files that have since moved are looked up under ``archive`` and omitted if not found. Lookups run on the
    executors, or on the driver if Arrow cannot open the store.
    """
    spark = files.sparkSession
    root_uri = _arrow_uri(spark, folder)
    if not root_uri:
        file_stats = []
        for uri, path in files.select("uri", "location").toLocalIterator():
            if status := storage.size_and_time(
                spark, unquote(uri), *([archive + unquote(path)] if archive else [])
            ):
                file_stats.append((path, *status))
        return spark.createDataFrame(file_stats, _FILE_STATS_SCHEMA)
    search_prefixes = (
        ["", unquote(urlsplit(storage.to_absolute_uri(spark, archive)).path)]
        if archive
        else [""]
    )

    def fetch_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(root_uri)
        bucket = root.removesuffix(unquote(urlsplit(root_uri).path))
        for batch in batches:
            missing = batch["location"].to_pylist()
            for prefix in search_prefixes:
                entries = dict(
                    zip(
                        missing,
                        file_system.get_file_info(
                            [bucket + prefix + unquote(loc) for loc in missing]
                        ),
                    )
                )
                missing = [loc for loc, info in entries.items() if not info.is_file]
                if rows := [
                    (loc, info.size, info.mtime_ns // 10**6)
                    for loc, info in entries.items()
                    if info.is_file
                ]:
                    yield pa.record_batch(
                        list(zip(*rows)),
                        names=["location", "size_bytes", "modified_millis"],
                    )

    repartitioned = files.select("location").repartition(
        spark.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(fetch_stats, _FILE_STATS_SCHEMA)


def _arrow_uri(spark: SparkSession, folder: str) -> str | None:
    """Return a folder URI that executors can open with Arrow, or None if it needs Hadoop connectors or settings."""
    uri = quote(storage.to_absolute_uri(spark, folder), safe="%/:@")
    try:
        file_system, root = FileSystem.from_uri(uri)
        return (
            uri if file_system.get_file_info(root).type == FileType.Directory else None
        )
    except (pa.ArrowException, OSError):
        return None


def read_landed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read all CSV files in a feed's folder as headers (``feed``, ``header``) and records (those plus ``fields``)."""
    numbered_lines = number_lines(_read_lines(spark.read, folder))
    blocks = storage.materialize(
        index_blocks(numbered_lines).withColumn(
            "feed", F.lit(PurePosixPath(folder).name)
        )
    )
    headers = blocks.select("uri", "feed", "header").distinct().drop("uri")
    return headers, parse_records(numbered_lines, blocks).select(
        "feed", "header", "fields"
    )


def archived_headers(files: DataFrame) -> DataFrame:
    """Add the parsed ``header`` to archived CSV files, dropping files that have none."""
    csv_files = files.filter(F.col("file_path").endswith(SUFFIX)).withColumn(
        "header", first_line(F.col("file_text"))
    )
    return csv_files.filter(F.col("header").isNotNull()).withColumn(
        "header", split_fields(F.col("header"))
    )


def archived_records(files: DataFrame) -> DataFrame:
    """Parse the data lines of archived CSV files into ``feed``, ``header`` and ``fields``."""
    lines = archived_headers(files).select(
        "feed",
        "header",
        F.posexplode(split_lines(F.col("file_text"))).alias("position", "line"),
    )
    # Each archived file is a single row, so rebalance its exploded lines across partitions before parsing.
    rebalanced = lines.filter(F.col("position") > 0).hint("rebalance", "position")
    return rebalanced.select(
        "feed", "header", split_fields(F.col("line")).alias("fields")
    )
