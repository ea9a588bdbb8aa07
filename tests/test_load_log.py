"""Test that the load log counts a single load's inserts without scanning silver. All data is synthetic."""

from __future__ import annotations

from unittest.mock import patch

from pyspark.sql import DataFrame

from tests.support import assert_rows, parse_table
from tests.test_query_plans import explain_plan
from tillhouse.facts import ORDER_ITEMS
from tillhouse.jobs import backfill
from tillhouse.lakehouse import Lakehouse
from tillhouse.session import configured
from tillhouse.sources.tables import Table

BRONZE_SCHEMA = (
    "order_id bigint, item_seq int, ingested_at timestamp_ntz, record_id bigint"
)
HISTORY = """
    1 1 2025-01-05 1
    1 1 2025-01-05 1
    1 2 2025-08-31 2
    - 1 2025-03-01 3
    2 - 2025-03-01 4
"""


def load(lake: Lakehouse, rows: str | DataFrame) -> bool:
    """Load rows into silver and return whether the query plan for their log entries scans silver files."""
    bronze_df = (
        parse_table(lake.spark, BRONZE_SCHEMA, rows) if isinstance(rows, str) else rows
    )
    bronze_df.write.mode("append").parquet(lake.path("bronze", ORDER_ITEMS.name))
    silver_path = lake.path("silver", ORDER_ITEMS.name)
    log_path = lake.path("ledger", "loads")
    with patch.object(
        Table, "merge", autospec=True, side_effect=Table.merge
    ) as mock_merge:
        lake.refine(
            ORDER_ITEMS,
            [backfill.load_logger(lake.spark, ORDER_ITEMS, silver_path, log_path)],
        )
    log_table, entries_df, *_ = mock_merge.call_args.args
    assert log_table.path == log_path
    return any(silver_path in file for file in entries_df.inputFiles())


def read_load_history(lake: Lakehouse) -> DataFrame:
    return backfill.load_history(lake.read("ledger", "loads"))


def test_single_load_is_logged_without_rescanning_silver(lake):
    scanned_silver = [
        load(lake, HISTORY),
        load(lake, "1 1 2025-09-01 5 \n 3 1 2025-09-01 6"),
    ]
    assert_rows(
        read_load_history(lake),
        "2025-08-31 backfill 5 2 2 1 2 \n 2025-09-01 daily 2 0 1 1 3",
    )
    assert scanned_silver == [False, False]


def test_line_with_null_ingestion_time_is_not_attributed_to_backfill(lake):
    load(lake, f"{HISTORY} 3 1 - 6")
    assert_rows(
        read_load_history(lake).select("phase", "rows_read", "inserted"),
        "backfill 5 2 \n daily 1 1",
    )


def test_empty_rejected_duplicate_and_mixed_loads_are_logged(spark, lake):
    load(lake, parse_table(spark, BRONZE_SCHEMA, HISTORY).limit(0))
    assert read_load_history(lake).isEmpty()
    for rows in "- - 2025-09-01 5", f"{HISTORY} 3 1 2025-09-02 6", "3 1 2025-09-03 7":
        load(lake, rows)
    expected = """
        2025-08-31 backfill 5 2 2 1 2
        2025-09-01 daily    1 1 0 0 2
        2025-09-02 daily    1 0 1 0 3
        2025-09-03 daily    1 0 0 1 3
    """
    assert_rows(read_load_history(lake), expected)


def test_inserts_are_reattributed_when_earlier_load_arrives_late(lake):
    load(lake, "1 1 2025-09-02 5 \n 3 1 2025-09-02 6")
    load(lake, HISTORY)
    assert_rows(
        read_load_history(lake),
        "2025-08-31 backfill 5 2 2 1 2 \n 2025-09-02 daily 2 0 1 1 3",
    )


def test_change_count_uses_parquet_footers_without_double_counting_split_files(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "table"), ["id"], change_feed=True)
    dataframe_cls = type(spark.range(0))
    table.merge(spark.range(5))
    table.merge(spark.range(5, 50_005, numPartitions=2))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert table.count_last_changes() == 50_000
    with patch.object(
        dataframe_cls, "count", lambda df: explain_plan(df.groupBy().count())
    ):
        assert "PushedAggregation: [COUNT(*)]" in table.count_last_changes()
