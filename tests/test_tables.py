"""Tests for keyed tables: merges, the change feed, month partitions and atomicity of failed writes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from tests.support import SimulatedCrash, collect_sorted
from tillhouse.operators.merge import (
    INSERT_ONLY,
    MergeRule,
    increment_assignments,
    keep_max_by,
    upsert,
    update_if_changed,
)
from tillhouse.sources import storage
from tillhouse.sources.tables import TransactionId, Table


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "table"), ["id"], month_of="day", change_feed=True
    )


@pytest.fixture
def batch(spark):
    """Return a factory that builds a DataFrame from (id, month of 2025, amount) tuples."""

    def build(*rows: tuple) -> DataFrame:
        values = ", ".join(str(row).replace("None", "NULL") for row in rows)
        columns = "int(id), make_date(2025, month, 15) AS day, int(amount)"
        return spark.sql(
            f"SELECT {columns} FROM VALUES {values} AS batch(id, month, amount)"
        )

    return build


def list_partition_files(table: Table, month: str) -> set[str]:
    return {path for path in table.read().inputFiles() if f"month={month}" in path}


def test_merge_upserts_and_emits_pre_and_post_images(table, batch):
    table.merge(batch((1, 1, 10), (2, 1, 20), (3, 1, 30)))
    before_df = table.read()
    table.merge(batch((2, 1, None), (3, 1, 30), (4, 1, 40)))

    assert collect_sorted(table.read(), "id", "amount") == [
        (1, 10),
        (2, None),
        (3, 30),
        (4, 40),
    ]
    assert collect_sorted(before_df, "id", "amount") == [(1, 10), (2, 20), (3, 30)]
    assert collect_sorted(
        table.last_changes(), "id", "change_type", "amount", "commit_version"
    ) == [
        (2, "update_postimage", None, 1),
        (2, "update_preimage", 20, 1),
        (3, "update_postimage", 30, 1),
        (3, "update_preimage", 30, 1),
        (4, "insert", 40, 1),
    ]


def test_merge_moves_keys_across_partitions_without_rewriting_others(table, batch):
    table.merge(batch((1, 1, 10), (2, 2, 20), (3, None, 30)))
    january_files = list_partition_files(table, "2025-01-01")
    table.merge(batch((2, 3, 20), (3, 3, 30)))

    assert table.months() == [date(2025, 1, 1), date(2025, 3, 1)]
    assert collect_sorted(table.read(), "id") == [(1,), (2,), (3,)]
    assert january_files and list_partition_files(table, "2025-01-01") == january_files


@pytest.mark.parametrize(
    "rule", [INSERT_ONLY, keep_max_by(["amount"]), update_if_changed(["day"])]
)
def test_match_skipped_by_merge_rule_does_not_rewrite_partition(table, batch, rule):
    table.merge(batch((1, 1, 10)))
    january_files = list_partition_files(table, "2025-01-01")
    table.merge(batch((1, 1, 5), (2, 2, 20)), rule)

    assert collect_sorted(table.read(), "id", "amount") == [(1, 10), (2, 20)]
    assert list_partition_files(table, "2025-01-01") == january_files


def test_key_matching_is_null_safe_by_default(table, batch):
    target_df = batch((None, 1, 10), (1, 1, 10))
    source_df = batch((None, 1, 11))
    table.merge(target_df)
    table.merge(source_df)

    assert collect_sorted(table.read(), "id", "amount") == [(None, 11), (1, 10)]
    assert collect_sorted(upsert(target_df, source_df, ["id"])) == collect_sorted(
        table.read()
    )
    assert collect_sorted(
        upsert(target_df, source_df, ["id"], null_safe=False), "id", "amount"
    ) == [(None, 10), (None, 11), (1, 10)]


def test_merge_is_idempotent_per_transaction_id(table, batch):
    increment_rule = MergeRule(
        assign=increment_assignments(["amount"]), delete_if="merged.amount = 0"
    )
    table.merge(batch((1, 1, 10), (2, 1, 5)), increment_rule, TransactionId("job", 0))
    for _ in range(2):
        table.merge(
            batch((1, 1, 1), (2, 1, -5), (3, 1, 0)),
            increment_rule,
            TransactionId("job", 1),
        )

    assert collect_sorted(table.read(), "id", "amount") == [(1, 11)]
    assert table.head().version == 1


def test_failed_write_leaves_table_and_change_feed_unchanged(table, batch):
    table.merge(batch((1, 1, 10)))
    with patch.object(storage, "publish", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        table.merge(batch((1, 1, 11)), step=TransactionId("job"))
    assert (
        collect_sorted(table.read(), "amount")
        == collect_sorted(table.read_changes(), "amount")
        == [(10,)]
    )

    table.merge(batch((1, 1, 11)), step=TransactionId("job"))
    assert collect_sorted(table.read(), "amount") == [(11,)]


def test_concurrent_writer_cannot_commit_same_version(table, batch):
    stale_head = table.head()
    table.append(batch((1, 1, 10)))
    with patch.object(Table, "head", return_value=stale_head), pytest.raises(
        FileExistsError
    ):
        table.append(batch((2, 1, 20)))
    assert collect_sorted(table.read(), "id") == [(1,)]


def test_delete_emits_changes_and_can_empty_table(table, batch):
    table.merge(batch((1, 1, 10)))
    table.delete(batch((1, None, None), (9, None, None)))

    assert table.read().isEmpty()
    assert collect_sorted(table.last_changes(), "id", "amount", "change_type") == [
        (1, 10, "delete")
    ]


def test_change_feed_can_be_enabled_on_existing_table(table, batch):
    existing_table = replace(table, change_feed=False)
    existing_table.merge(batch((1, 1, 10)))
    with pytest.raises(ValueError, match="does not publish"):
        existing_table.stream_changes()
    existing_table.enable_change_feed()
    existing_table.merge(batch((1, 1, 11)))

    assert collect_sorted(
        existing_table.read_changes(), "commit_version", "change_type", "amount"
    ) == [
        (1, "insert", 10),
        (2, "update_postimage", 11),
        (2, "update_preimage", 10),
    ]


def test_compaction_rewrites_fragmented_partitions_without_emitting_changes(
    table, batch
):
    table.append(batch((1, 1, 10), (2, 2, 20)))
    january_files = list_partition_files(table, "2025-01-01")
    for key in (3, 4):
        table.append(batch((key, 2, 0)))
        table.compact()

    assert (
        collect_sorted(table.read(), "id")
        == collect_sorted(table.read_changes(), "id")
        == [(1,), (2,), (3,), (4,)]
    )
    assert (
        len(list_partition_files(table, "2025-02-01")) == 1
        and list_partition_files(table, "2025-01-01") == january_files
    )
    assert table.superseded_folders() == [
        f"{table.path}/commit_version=2/change_type=kept/month=2025-02-01"
    ]
    assert table.superseded_folders(grace=timedelta(hours=1)) == []


@pytest.mark.parametrize("change_feed", [False, True])
def test_small_merge_rewrites_only_affected_key_ranges(spark, tmp_path, change_feed):
    table = Table(
        spark, str(tmp_path / "table"), ["id"], change_feed=change_feed, key_ranges=True
    )
    table.merge(spark.range(10_000).selectExpr("xxhash64(id) AS id", "0 AS amount"))
    files_before = set(table.read().inputFiles())
    table.merge(
        spark.range(9997, 10_002).selectExpr("xxhash64(id) AS id", "1 AS amount")
    )

    assert (
        len(files_before) == 25
        and len(files_before & set(table.read().inputFiles())) >= 22
    )
    assert collect_sorted(table.read().groupBy("amount").count()) == [(0, 9997), (1, 5)]


def test_merge_rejects_mismatched_columns(table, batch):
    table.append(batch((1, 1, 10)))
    with pytest.raises(ValueError, match="has the columns"):
        table.merge(batch((2, 1, 10)).drop("amount"))


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert storage.create_scratch_folder(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_keeping_last_step_deletes_own_intermediates_and_keeps_result(spark):
    def materialize_step() -> DataFrame:
        return storage.materialize(spark.range(1))

    before_df = materialize_step()
    with storage.keeping_last_step(spark):
        with storage.keeping_last_step(spark):
            intermediate_df = materialize_step()
            inner_result_df = materialize_step()
        result_df = storage.materialize(inner_result_df)

    files = [
        df.inputFiles()[0]
        for df in (before_df, intermediate_df, inner_result_df, result_df)
    ]
    assert [bool(storage.size_and_time(spark, file)) for file in files] == [
        True,
        False,
        False,
        True,
    ]


def test_cluster_requires_shared_checkpoint_dir():
    with patch("pyspark.sql.SparkSession") as mock_spark, pytest.raises(
        ValueError, match="spark.checkpoint.dir"
    ):
        mock_spark.conf.get.return_value = (
            mock_spark.sparkContext.getCheckpointDir.return_value
        ) = None
        mock_spark.sparkContext.master = "yarn"
        storage.get_checkpoint_root(mock_spark)
