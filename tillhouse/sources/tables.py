"""Keyed Parquet tables with a change data feed, written by ordinary Spark jobs.

Each commit is a single partitioned Parquet write, published by renaming its staging directory::

    commit_version=3/change_type=insert/month=2025-01-01/   inserted rows, shared by the table and the change feed
    commit_version=3/change_type=kept/month=2024-12-01/     a partition rewritten because one of its rows changed
    commit_version=3/change_type=update_preimage/...        change feed only, as are post-images and deletes
    commit_version=3/_commit.json

``_commit.json`` lists the folders in the current snapshot, much as a metastore lists partition locations.
Folders are never modified or removed, so readers are isolated from writers and a failed job leaves the table
unchanged. The change feed reads the same files through their partition columns, so the table and its feed stay
consistent and inserted rows are stored only once. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import math
import time
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions.dates import month_of
from tillhouse.operators.changes import (
    CHANGE_TYPE,
    CHANGE_TYPES,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    FEED_COLUMNS,
    INSERT,
    has_change_type,
)
from tillhouse.operators.joins import compute_key_bounds
from tillhouse.operators.merge import (
    CURRENT_ROW_TYPES,
    INSERT_ONLY,
    KEPT,
    OVERWRITE,
    DELETE_MATCHED,
    MergeRule,
    inserted_rows,
    join_batch_to_stored,
    apply_matched_clauses,
)
from tillhouse.session import configured
from tillhouse.sources import storage

MONTH = "month"
KEY_RANGE = "key_range"
# Rows per key range = this factor * sqrt(table rows): 4,000 for a million rows, 400,000 for ten billion.
# This keeps both the cost of updating one row and the partition count sublinear in the table size.
RANGE_ROWS_PER_ROOT = 4
_COMMIT_FILE = "_commit.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each file has a fixed creation cost, so stop AQE from coalescing all small month partitions into one task.
_MONTHLY_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
# Only the DataSource V2 Parquet reader can push a count down to the file footers.
_FOOTER_COUNT_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

CommitMetadata = Mapping[str, str | int | None]
log = logging.getLogger(__name__)


class TransactionId(NamedTuple):
    """Identifies a write so that retries are idempotent. Numbers increase monotonically for each writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Commit:
    """The state of a table after a write. Version -1 means the table does not exist yet."""

    version: int = -1
    micros: int = 0
    """The commit timestamp in epoch microseconds, strictly increasing across versions."""
    columns: dict[str, str] = field(default_factory=dict)
    by_month: bool = False
    by_key_range: bool = False
    change_feed: bool = False
    folders: list[str] = field(default_factory=list)
    """The data folders in this snapshot, relative to the table path."""
    steps: dict[str, int] = field(default_factory=dict)
    """The last committed transaction number for each writer."""
    marks: CommitMetadata = field(default_factory=dict)

    @property
    def partition(self) -> dict[str, str]:
        """The name and type of the partition column below commit version and change type, if any."""
        return (
            {MONTH: "date"}
            if self.by_month
            else {KEY_RANGE: "int"} if self.by_key_range else {}
        )

    @property
    def levels(self) -> dict[str, str]:
        """All partition columns and their types, outermost first."""
        return {COMMIT_VERSION: "bigint", CHANGE_TYPE: "string", **self.partition}

    @property
    def scan_schema(self) -> str:
        return _schema_ddl(
            {**self.columns, COMMIT_TIMESTAMP: "timestamp_ntz", **self.levels}
        )

    @property
    def folder_of_row(self) -> str:
        """SQL expression for a row's source folder. It uses only partition columns, allowing partition pruning."""
        segments = (
            f"'{column}=' || coalesce(string({column}), '{_NULL_PARTITION}')"
            for column in self.levels
        )
        return f"concat_ws('/', {', '.join(segments)})"

    def leaf_pattern(self, change_types: Sequence[str]) -> str:
        """Return a glob for the leaf partitions of the given change types within one commit."""
        return _change_type_glob(change_types) + "".join(
            f"/{name}=*" for name in self.partition
        )

    def includes(self, step: TransactionId | None) -> bool:
        return step is not None and self.steps.get(step.writer, -1) >= step.number


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``. Readers need only the path; the other fields configure writes.

    ``month_of`` names a date or timestamp column used to partition by month. Growing tables without such a
    column can set ``key_ranges`` to range-partition by key. Once a write enables ``change_feed``, that write
    and all later ones publish their changes. The first write fixes the schema.
    ``regroup=False`` avoids a shuffle when the input is already partitioned by month.

    Writes accept ``step``, a transaction ID that makes them idempotent, and ``marks``, commit metadata such as
    a high-water mark that is committed atomically with the rows.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    month_of: str | None = None
    change_feed: bool = False
    regroup: bool = True
    key_ranges: bool = False

    def head(self) -> Commit:
        """Return the latest commit."""
        commit_folders = storage.glob_paths(
            self.spark, self.path, f"{COMMIT_VERSION}=*"
        )
        return self._commit_at(
            max(
                (int(folder.partition("=")[2]) for folder in commit_folders), default=-1
            )
        )

    def exists(self) -> bool:
        return storage.is_folder(self.spark, f"{self.path}/{COMMIT_VERSION}=0")

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows, using only metadata."""
        return not self.head().folders

    def read(self, with_month: bool = False) -> DataFrame:
        """Read the current snapshot, isolated from later writes. Filters on ``month`` prune partitions."""
        head = self._existing_head()
        return _select(
            self._scan(head, head.folders),
            *head.columns,
            *([MONTH] if with_month else []),
        )

    def months(self) -> list[date]:
        """Return the non-empty month partitions in ascending order, using only metadata."""
        partition_values = set(map(_parse_month_partition, self.head().folders))
        return sorted(
            date.fromisoformat(value)
            for value in partition_values - {"", _NULL_PARTITION}
        )

    def commit_time(self, version: int) -> datetime:
        """Return a version's ``commit_timestamp``, using only metadata."""
        return datetime(1970, 1, 1) + timedelta(
            microseconds=self._commit_at(version).micros
        )

    def read_changes(self, version: int | None = None) -> DataFrame:
        """Read the full change feed, or only the changes in ``version``."""
        head = self._existing_head()
        pattern = f"{COMMIT_VERSION}={'*' if version is None else version}/{_change_type_glob(CHANGE_TYPES)}"
        return _select(
            self._scan(head, storage.glob_paths(self.spark, self.path, pattern)),
            *head.columns,
            *FEED_COLUMNS,
        )

    def last_changes(self) -> DataFrame:
        """Read the changes in the latest commit."""
        return self.read_changes(self.head().version)

    def last_change_types(self) -> set[str]:
        """Return the change types published by the latest commit, using only metadata."""
        pattern = (
            f"{COMMIT_VERSION}={self.head().version}/{_change_type_glob(CHANGE_TYPES)}"
        )
        return {
            folder.rpartition("=")[2]
            for folder in storage.glob_paths(self.spark, self.path, pattern)
        }

    def count_last_changes(self) -> int:
        """Count the changes published by the latest commit from the Parquet footers, without scanning rows."""
        with configured(self.spark, _FOOTER_COUNT_CONF):
            return self.last_changes().count()

    def stream_changes(
        self, change_types: Sequence[str] = CHANGE_TYPES, **options: str
    ) -> DataFrame:
        """Stream the change feed from the first version. ``options`` are passed to the file source."""
        head = self._existing_head()
        if not head.change_feed:
            raise ValueError(f"{self.path} does not publish its changes")
        reader = self.spark.readStream.schema(head.scan_schema).options(
            basePath=self.path, **options
        )
        changes = reader.parquet(
            f"{self.path}/{COMMIT_VERSION}=*/{_change_type_glob(change_types)}"
        )
        return _select(changes, *head.columns, *FEED_COLUMNS)

    def superseded_folders(self, grace: timedelta = timedelta()) -> list[str]:
        """List folders unused by the table and its change feed for at least ``grace``, for retention cleanup."""
        commit, cutoff_micros = (
            self.head(),
            time.time_ns() // 1000 - grace // timedelta(microseconds=1),
        )
        while commit.version >= 0 and commit.micros > cutoff_micros:
            commit = self._commit_at(commit.version - 1)
        older_versions = {
            f"{COMMIT_VERSION}={version}" for version in range(commit.version)
        }
        unreferenced = set(
            storage.glob_paths(
                self.spark, self.path, f"*/{commit.leaf_pattern([KEPT])}"
            )
        ) - set(commit.folders)
        return sorted(
            f"{self.path}/{folder}"
            for folder in unreferenced
            if folder.partition("/")[0] in older_versions
        )

    def append(
        self,
        df: DataFrame,
        step: TransactionId | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Append rows without checking for duplicate keys."""
        head = self.head()
        if not head.includes(step):
            self._commit(head, self._conform(head, df), [], step, marks)

    def overwrite(
        self,
        df: DataFrame,
        step: TransactionId | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Replace the table's contents with ``df``. Not supported for tables with a change feed."""
        head = self.head()
        if head.change_feed or self.change_feed:
            raise ValueError(
                f"{self.path} has a change feed, whose readers would not learn of the dropped rows"
            )
        if not head.includes(step):
            self._commit(head, self._conform(head, df), head.folders, step, marks)

    def merge(
        self,
        batch: DataFrame,
        rule: MergeRule = OVERWRITE,
        step: TransactionId | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Merge a batch with unique keys, creating the table if needed. Key matching is null-safe.

        New keys are appended. Only folders containing changed rows are rewritten; they are found by
        scanning the key columns within the batch's key range.
        """
        head = self.head()
        if head.includes(step):
            return
        batch = self._conform(head, batch)
        if not head.folders:
            self._commit(
                head, inserted_rows(None, batch, self.key, rule), [], step, marks
            )
            return
        with storage.caching() as cache:
            changes, replaced_folders = self._merged(head, cache(batch), rule, cache)
            self._commit(head, changes, replaced_folders, step, marks)

    def delete(self, keys: DataFrame, step: TransactionId | None = None) -> None:
        """Delete the rows matching ``keys``, which must not contain duplicates."""
        padded_keys = (
            self.read()
            .limit(0)
            .unionByName(keys.select(*self.key), allowMissingColumns=True)
        )
        self.merge(padded_keys, DELETE_MATCHED, step)

    def enable_change_feed(self) -> None:
        """Enable the change feed on an existing table, publishing its current rows as inserts."""
        head = self._existing_head()
        if not head.change_feed:
            self._commit(
                replace(head, change_feed=True),
                self._conform(head, self.read()),
                head.folders,
            )

    def compact(self, min_folders: int = 2) -> None:
        """Compact each month partition that is fragmented across at least ``min_folders`` folders.

        The data is unchanged and no changes are published. A table without month partitions is rewritten in full.
        """
        head = self._existing_head()
        folder_counts = Counter(map(_parse_month_partition, head.folders))
        fragmented = [
            folder
            for folder in head.folders
            if folder_counts[_parse_month_partition(folder)] >= min_folders
        ]
        if fragmented:
            df = self._conform(
                head, _select(self._scan(head, fragmented), *head.columns)
            )
            self._commit(head, df.withColumn(CHANGE_TYPE, F.lit(KEPT)), fragmented)

    def _commit_at(self, version: int) -> Commit:
        if version < 0:
            return Commit()
        return Commit(
            **json.loads(
                storage.read_text(
                    self.spark, f"{self.path}/{COMMIT_VERSION}={version}/{_COMMIT_FILE}"
                )
            )
        )

    def _existing_head(self) -> Commit:
        head = self.head()
        if not head.columns:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return head

    def _scan(self, head: Commit, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(head.scan_schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _conform(self, head: Commit, df: DataFrame) -> DataFrame:
        """Reorder and cast ``df`` to the table schema. Raise if the column names or partitioning differ."""
        if not head.columns:
            return df
        if (head.by_month, head.by_key_range) != (
            self.month_of is not None,
            self.key_ranges,
        ):
            raise ValueError(
                f"{self.path} was created with other partitions: {list(head.partition)}"
            )
        if set(df.columns) != set(head.columns):
            raise ValueError(
                f"{self.path} has the columns {list(head.columns)}, not {df.columns}"
            )
        return df.to(DataType.fromDDL(_schema_ddl(head.columns)))

    def _merged(
        self, head: Commit, batch: DataFrame, rule: MergeRule, cache: storage.Cache
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows to write and the folders they replace when merging into a non-empty table."""
        key_bounds = compute_key_bounds(batch, self.key)
        stored = self._scan(head, head.folders)
        candidates = stored.filter(key_bounds.contains)
        if rule == INSERT_ONLY:
            return (
                inserted_rows(candidates, batch, self.key, rule, key_bounds.has_nulls),
                [],
            )

        # Find batch rows with an existing key. If the rule allows the update, tag them with the stored row's folder.
        joined = join_batch_to_stored(candidates, batch, self.key, key_bounds.has_nulls)
        matched = cache(
            joined.selectExpr(
                "new.*", f"if({rule.update_if}, {head.folder_of_row}, NULL) AS _folder"
            )
        )
        updates = matched.filter("_folder IS NOT NULL")
        affected_folders = [
            folder for (folder,) in updates.select("_folder").distinct().collect()
        ]
        inserts = inserted_rows(matched, batch, self.key, rule, key_bounds.has_nulls)
        if not affected_folders:
            return inserts, []

        to_rewrite = stored.filter(
            f"{head.folder_of_row} IN ({', '.join(map(repr, affected_folders))})"
        )
        merged = apply_matched_clauses(
            _select(to_rewrite, *head.columns),
            updates,
            self.key,
            rule,
            key_bounds.has_nulls,
        )
        return (
            merged.unionByName(inserts.withColumn(CHANGE_TYPE, F.lit(INSERT))),
            affected_folders,
        )

    def _commit(
        self,
        head: Commit,
        changes: DataFrame,
        replaced_folders: Sequence[str],
        step: TransactionId | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Write the next version and its commit file to a staging directory, then publish it with a rename."""
        commit = Commit(
            version=head.version + 1,
            micros=max(time.time_ns() // 1000, head.micros + 1),
            columns=head.columns or dict(changes.dtypes),
            by_month=self.month_of is not None,
            by_key_range=self.key_ranges,
            change_feed=head.change_feed or self.change_feed,
            folders=sorted(set(head.folders) - set(replaced_folders)),
            steps={**head.steps, **({step.writer: step.number} if step else {})},
            marks={**head.marks, **(marks or {})},
        )
        staging_path = f"{self.path}/_staged-{uuid.uuid4().hex}"
        commit_folder = f"{COMMIT_VERSION}={commit.version}"
        with storage.caching() as cache:
            self._write(commit, changes, staging_path, cache)
        added_folders = {
            f"{commit_folder}/{folder}"
            for folder in storage.glob_paths(
                self.spark, staging_path, commit.leaf_pattern(CURRENT_ROW_TYPES)
            )
        }
        commit = replace(commit, folders=sorted(added_folders.union(commit.folders)))
        storage.write_text(
            self.spark, f"{staging_path}/{_COMMIT_FILE}", json.dumps(asdict(commit))
        )
        storage.publish(self.spark, staging_path, f"{self.path}/{commit_folder}")
        log.info(
            "%s version %d: %d folders in, %d out",
            self.path,
            commit.version,
            len(added_folders),
            len(replaced_folders),
        )

    def _write(
        self, commit: Commit, changes: DataFrame, path: str, cache: storage.Cache
    ) -> None:
        """Write one folder per change type and partition, sorted by key so that key filters can skip row groups.

        Rows without a ``change_type`` are treated as inserts.
        """
        has_type_column = CHANGE_TYPE in changes.columns
        if has_type_column and not commit.change_feed:
            changes = changes.filter(has_change_type(*CURRENT_ROW_TYPES)).drop(
                CHANGE_TYPE
            )
            has_type_column = False
        commit_ts = datetime(1970, 1, 1) + timedelta(microseconds=commit.micros)
        metadata_exprs = [f"TIMESTAMP_NTZ '{commit_ts}' AS {COMMIT_TIMESTAMP}"]
        if not has_type_column:
            metadata_exprs.append(
                f"'{INSERT if commit.change_feed else KEPT}' AS {CHANGE_TYPE}"
            )
        changes = changes.selectExpr("*", *metadata_exprs)
        dynamic_partition_columns = [CHANGE_TYPE] if has_type_column else []
        if self.month_of:
            dynamic_partition_columns.append(MONTH)
            changes = changes.withColumn(
                MONTH,
                F.when(has_change_type(*CURRENT_ROW_TYPES), month_of(self.month_of)),
            )
            if self.regroup:
                # Rebalance so that small months get a single file and large months are split across tasks.
                changes = changes.hint("rebalance", *dynamic_partition_columns)
        elif self.key_ranges:
            dynamic_partition_columns.append(KEY_RANGE)
            changes = self._in_key_ranges(commit, cache(changes))
        if dynamic_partition_columns or self.key:
            changes = changes.sortWithinPartitions(
                *dynamic_partition_columns, *self.key
            )
        with configured(
            changes.sparkSession, _MONTHLY_WRITE_CONF if self.month_of else {}
        ):
            changes.write.partitionBy(*list(commit.levels)[1:]).parquet(path)

    def _in_key_ranges(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` evenly by key. Boundaries are computed for each write and are not persisted."""
        new_row_count = df.count()
        total_row_count = new_row_count + (
            self._scan(commit, commit.folders).count() if commit.folders else 0
        )
        num_partitions = 1 + new_row_count // (
            1 + RANGE_ROWS_PER_ROOT * math.isqrt(total_row_count)
        )
        return df.repartitionByRange(num_partitions, *self.key).withColumn(
            KEY_RANGE, F.spark_partition_id()
        )


def _select(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(*(f"`{name}`" for name in columns))


def _schema_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def _parse_month_partition(folder: str) -> str:
    return folder.partition(f"/{MONTH}=")[2]


def _change_type_glob(change_types: Sequence[str]) -> str:
    return f"{CHANGE_TYPE}={{{','.join(change_types)}}}"
