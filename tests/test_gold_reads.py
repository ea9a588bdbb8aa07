"""Gold scans a new silver commit once, but still checks batches that may span several commits. All data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.support import SimulatedCrash, collect_sorted, parse_table
from tillhouse.facts import SHIPMENTS
from tillhouse.lakehouse import Lakehouse
from tillhouse.sources import storage
from tillhouse.sources.tables import Table
from tillhouse.streaming.gold import load_gold
from tillhouse.streaming.silver import merge_into_silver, silver_table


def commit_shipments(lake: Lakehouse, text: str) -> Table:
    """Merge shipments into silver in one commit. Each row gives order ID, month of 2025, carrier and record ID."""
    bronze_df = parse_table(
        lake.spark, "order_id bigint, month int, carrier string, record_id bigint", text
    ).selectExpr(
        "order_id",
        "1 AS shipment_id",
        "string(make_date(2025, month, 10)) AS order_dt",
        "carrier",
        "record_id",
        "TIMESTAMP_NTZ '2025-09-01' AS ingested_at",
    )
    silver = silver_table(lake.spark, SHIPMENTS, lake.path("silver", SHIPMENTS.name))
    merge_into_silver(SHIPMENTS, bronze_df, silver)
    return silver


def count_rows_scanned_on_publish(lake: Lakehouse) -> int:
    """Publish shipments to gold and return the total numInputRows, which counts a batch's rows once per scan."""
    original_await = StreamingQuery.awaitTermination
    with patch.object(
        StreamingQuery, "awaitTermination", autospec=True, side_effect=original_await
    ) as mock_await:
        lake.publish(SHIPMENTS)
    return sum(
        progress.numInputRows
        for progress in mock_await.call_args.args[0].recentProgress
    )


def read_gold_carriers(lake: Lakehouse) -> list[tuple]:
    return collect_sorted(lake.read("gold", SHIPMENTS.name), "order_id", "carrier")


def test_each_new_commit_is_read_once(lake):
    commit_shipments(lake, "1 1 DHL 1 \n 1 1 DHL 1 \n 2 - - 2 \n - 1 DHL 3")
    assert count_rows_scanned_on_publish(lake) == 2
    silver = commit_shipments(lake, "1 1 UPS 4 \n 3 2 DHL 5")
    assert count_rows_scanned_on_publish(lake) == 2

    assert read_gold_carriers(lake) == [(1, "UPS"), (2, None), (3, "DHL")]
    high_watermark = lake.table("gold", SHIPMENTS.name).head().marks["applied_until"]
    assert high_watermark == str(silver.last_changes().first().commit_timestamp)


def test_catch_up_after_empty_first_commit_keeps_latest_values(lake):
    commit_shipments(lake, "- 1 DHL 1")
    assert lake.publish(SHIPMENTS).is_empty()
    commit_shipments(lake, "1 1 DHL 2")
    commit_shipments(lake, "1 1 UPS 3")
    lake.publish(SHIPMENTS)
    assert read_gold_carriers(lake) == [(1, "UPS")]


def test_replay_with_new_checkpoint_is_not_treated_as_single_commit(spark, lake):
    commit_shipments(lake, "1 1 DHL 1")
    gold = lake.publish(SHIPMENTS)
    silver = commit_shipments(lake, "1 1 UPS 2")
    load_gold(
        spark, SHIPMENTS, silver.path, gold.path, lake.checkpoint("gold", "again")
    )
    assert read_gold_carriers(lake) == [(1, "UPS")]


def test_remainder_of_split_commit_is_not_treated_as_part_of_next_commit(lake):
    original_publish = storage.publish

    def crash_after_first_version(spark, staging_path: str, final_path: str) -> None:
        if not final_path.endswith("=0"):
            raise SimulatedCrash("killed by the test")
        original_publish(spark, staging_path, final_path)

    commit_shipments(lake, "1 1 DHL 1 \n 2 2 DHL 2 \n 3 3 DHL 3")
    with patch.object(storage, "publish", crash_after_first_version), pytest.raises(
        StreamingQueryException, match="killed"
    ):
        replace(lake, max_bytes=1).publish(SHIPMENTS)
    commit_shipments(lake, "1 1 UPS 4 \n 2 2 UPS 5 \n 3 3 UPS 6")
    lake.publish(SHIPMENTS)
    assert read_gold_carriers(lake) == [(1, "UPS"), (2, "UPS"), (3, "UPS")]
