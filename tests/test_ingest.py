"""Test landing-to-bronze ingestion using synthetic files with schema drift and corrupt records."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.support import (
    assert_matches_reference,
    run_with_crashes,
    collect_sorted,
    run_reference_query,
)
from tillhouse.facts import ORDER_ITEMS, SHIPMENTS
from tillhouse.lakehouse import Lakehouse
from tillhouse.plans import layers
from tillhouse.quality.landing import detect_schema_drift
from tillhouse.session import configured
from tillhouse.sources import landing, storage
from tillhouse.sources.archive import LANDING_FILES, split_at_cut_over, read_archive
from tillhouse.sources.landing import restore_files
from tillhouse.streaming.bronze import LINEAGE_COLUMNS, ingest_files, update_file_ledger

HEADER = "order_id,shipment_id,order_dt,carrier\n"


@pytest.fixture
def lake(lake: Lakehouse) -> Lakehouse:
    return replace(lake, audited=True)


def write_landing_file(
    lake: Lakehouse, name: str, text: str, feed: str = SHIPMENTS.name
) -> Path:
    path = Path(lake.path("landing", feed), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def test_each_file_is_parsed_with_its_own_header_without_data_loss(lake):
    write_landing_file(
        lake, "plain.csv", HEADER + '1,1,2025-01-01," D,""H"" L"\n2,#9\n3,1,,x,,surplus'
    )
    write_landing_file(
        lake,
        "drifted.csv",
        "\ufeff\r\ncarrier,dock,order_id,Order_dt\r\n\r\nups,7,004,soon\r\n",
    )
    bronze_df = lake.ingest(SHIPMENTS).read()

    rows = collect_sorted(
        bronze_df, *SHIPMENTS.columns, "rescued_count", "rescued_data"
    )
    assert [(*row[:-1], row[-1] and json.loads(row[-1])) for row in rows] == [
        (1, 1, "2025-01-01", ' D,"H" L', 0, None),
        (2, None, None, None, 1, {"shipment_id": "#9"}),
        (3, 1, None, "x", 1, {"_c5": "surplus"}),
        (4, None, None, "ups", 2, {"dock": "7", "Order_dt": "soon"}),
    ]
    drift_df = detect_schema_drift(lake.read("ledger", SHIPMENTS.name))
    assert collect_sorted(
        drift_df, "added_columns", "missing_columns", "reordered"
    ) == [
        ([], [], False),
        (["Order_dt", "dock"], ["order_dt", "shipment_id"], True),
    ]


def test_incremental_runs_load_only_new_files_regardless_of_modification_time(lake):
    assert lake.ingest(SHIPMENTS).read().isEmpty()
    files = {
        "a b.csv": HEADER + "1,1\n1,1\n",
        "empty.csv": "",
        "head.csv": HEADER,
        "x.csv.tmp": HEADER + "9,9",
    }
    for name, text in files.items():
        write_landing_file(lake, name, text)
    run_with_crashes(lake.ingest, SHIPMENTS)
    os.utime(
        write_landing_file(lake, "2020/late.csv", HEADER + "2,1"), (86_400, 86_400)
    )
    lake.ingest(SHIPMENTS)
    bronze_df = lake.ingest(SHIPMENTS).read()

    assert collect_sorted(bronze_df, "record_id", "order_id") == [
        (0, 1),
        (1, 1),
        (2, 2),
    ]
    assert bronze_df.filter("order_id = 2").first().landed_at == datetime(1970, 1, 2)
    assert collect_sorted(
        lake.read("ledger", SHIPMENTS.name),
        "file_path",
        "status",
        "data_rows",
        "size_bytes",
    ) == [
        ("order_shipments/2020/late.csv", "loaded", 1, len(HEADER) + 3),
        ("order_shipments/a b.csv", "loaded", 2, len(HEADER) + 8),
        ("order_shipments/empty.csv", "empty", 0, 0),
        ("order_shipments/head.csv", "header_only", 0, len(HEADER)),
        ("order_shipments/x.csv.tmp", "skipped", 0, len(HEADER) + 3),
    ]


def test_file_split_across_partitions_preserves_header_and_line_order(spark, lake):
    write_landing_file(
        lake,
        "large.csv",
        "\n" * 3000
        + "shipment_id,order_id\n"
        + "".join(f"1,{line}\n" for line in range(2000)),
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        bronze_df = lake.ingest(SHIPMENTS).read()
    assert collect_sorted(bronze_df, "record_id", "order_id", "rescued_count") == [
        (line, line, 0) for line in range(2000)
    ]


def test_ledger_is_complete_after_checkpoint_compaction(spark, lake):
    for row_count in range(3):
        write_landing_file(lake, f"{row_count}.csv", HEADER + "1,1\n" * row_count)
    with configured(spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}):
        replace(lake, max_files=1).ingest(SHIPMENTS)
    assert collect_sorted(lake.read("ledger", SHIPMENTS.name), "data_rows") == [
        (0,),
        (1,),
        (2,),
    ]


def test_archives_loaded_files_and_records_empty_files_in_ledger(lake):
    files = {
        "empty.csv": "",
        "first.csv": HEADER + "1,1",
        "uploading.csv.tmp": HEADER,
        "last.csv": HEADER + "2,1",
    }
    for day, (name, text) in enumerate(files.items(), start=1):
        os.utime(write_landing_file(lake, name, text), (86_400 * day,) * 2)
    bronze = replace(lake, max_files=1, archive_loaded=True).ingest(SHIPMENTS)

    archived = {path.name for path in Path(lake.root, "loaded").rglob("*.csv*")}
    remaining = {path.name for path in Path(lake.landing).rglob("*.csv*")}
    assert (
        archived >= {"empty.csv", "first.csv"}
        and "uploading.csv.tmp" in remaining == files.keys() - archived
    )
    assert collect_sorted(bronze.read(), "order_id") == [(1,), (2,)]
    assert collect_sorted(lake.read("ledger", SHIPMENTS.name), "status") == [
        ("empty",),
        *[("loaded",)] * 2,
        ("skipped",),
    ]


def test_distributed_listing_finds_same_unread_files_as_hadoop(spark, lake):
    visible_files = ["empty.csv", "a b/é+%20/deep.csv", "_day=1/notes.txt"]
    for name in [
        *visible_files,
        ".hidden.csv",
        "_staging/early.csv",
        "late.csv._COPYING_",
    ]:
        os.utime(write_landing_file(lake, name, "\n"), (86_400, 86_400))
    with patch.object(
        type(spark.range(0)),
        "inputFiles",
        side_effect=AssertionError("listed outside the tasks"),
    ):
        with patch.object(
            storage,
            "size_and_time",
            side_effect=AssertionError("looked up outside the tasks"),
        ):
            distributed_df = update_file_ledger(
                spark, lake.landing, *lake.output("ledger", "by_tasks")
            ).read()
    with patch.object(
        landing,
        "FileSystem",
        **{"from_uri.side_effect": pa.ArrowInvalid("unknown store")},
    ):
        hadoop_df = update_file_ledger(
            spark, lake.landing, *lake.output("ledger", "by_hadoop")
        ).read()

    expected = [
        (f"{SHIPMENTS.name}/{name}", 1, datetime(1970, 1, 2))
        for name in sorted(visible_files)
    ]
    assert (
        collect_sorted(distributed_df, "file_path", "size_bytes", "modified_at")
        == expected
    )
    assert collect_sorted(distributed_df) == collect_sorted(hadoop_df)


@pytest.mark.parametrize("had_ledger", [True, False])
def test_new_checkpoint_does_not_reload_files(spark, lake, had_ledger):
    landing_dir = write_landing_file(lake, "old.csv", HEADER + "1,1").parent
    bronze = replace(lake, audited=had_ledger).ingest(SHIPMENTS)
    write_landing_file(lake, "new.csv", HEADER + "2,1")
    ledger = lake.table("ledger", SHIPMENTS.name)
    ingest_files(
        spark,
        SHIPMENTS.columns,
        str(landing_dir),
        bronze.path,
        lake.checkpoint("bronze", "anew"),
        ledger.path,
    )

    assert collect_sorted(bronze.read(), "record_id", "order_id") == [(0, 1), (1, 2)]
    assert collect_sorted(ledger.read(), "status") == [("loaded",)] * 2


def test_existing_checkpoint_with_missing_table_raises(spark, lake):
    landing_dir = write_landing_file(lake, "old.csv", HEADER + "1,1").parent
    lake.ingest(SHIPMENTS)
    missing_table = lake.table("bronze", "missing")
    with pytest.raises(FileNotFoundError, match="use a new checkpoint"):
        ingest_files(
            spark,
            SHIPMENTS.columns,
            str(landing_dir),
            missing_table.path,
            lake.checkpoint("bronze", SHIPMENTS.name),
        )
    assert not missing_table.exists()


def test_bronze_matches_reference_after_incremental_runs_and_crashes(
    spark, lake, odd_archive
):
    for files_df in split_at_cut_over(
        read_archive(spark, odd_archive, LANDING_FILES), column="modified_at"
    ):
        restore_files(files_df, lake.landing)
        bronze = run_with_crashes(lake.ingest, ORDER_ITEMS)
    assert_matches_reference(bronze.read(), odd_archive, "bronze_order_items_ingest")


def test_inferred_schema_is_reused_and_later_drift_is_rescued(lake):
    write_landing_file(lake, "notes.txt", "", feed="stock")
    assert lake.ingest_undeclared("stock") is None
    write_landing_file(
        lake,
        "1.csv",
        "sku,units,counted,file_path\nA,3,2025-01-01 10:00:00,x\n",
        feed="stock",
    )
    lake.ingest_undeclared("stock")
    write_landing_file(lake, "2.csv", "units,sku,shelf\n2.5,B,top\n", feed="stock")
    bronze_df = lake.ingest_undeclared("stock").read()

    assert bronze_df.dtypes[1:4] == [
        ("sku", "string"),
        ("units", "int"),
        ("counted", "timestamp_ntz"),
    ]
    assert collect_sorted(bronze_df, "sku", "units", "rescued_data") == [
        ("A", 3, '{"file_path":"x"}'),
        ("B", None, '{"units":"2.5","shelf":"top"}'),
    ]


def test_rescues_over_a_thousand_unexpected_columns(lake):
    extra_columns = [f"stray{index}" for index in range(1200)]
    write_landing_file(
        lake,
        "wide.csv",
        ",".join(["sku", *extra_columns]) + "\nC" + ",x" * len(extra_columns),
        feed="stock",
    )
    for sku in "AB":
        write_landing_file(lake, f"{sku}.csv", f"sku,units\n{sku},3\n", feed="stock")
    bronze_df = lake.ingest_undeclared("stock").read()

    assert collect_sorted(bronze_df.drop(*LINEAGE_COLUMNS)) == [
        ("A", 3),
        ("B", 3),
        ("C", None),
    ]
    assert json.loads(
        bronze_df.filter("sku = 'C'").first().rescued_data
    ) == dict.fromkeys(extra_columns, "x")


def test_ingest_with_inferred_schema_accounts_for_every_value(spark, odd_archive):
    column_stats = {
        row.column_name: row
        for row in layers.bronze_inferred_schema_ingest(spark, odd_archive).collect()
    }
    inferred = run_reference_query(odd_archive, "landing_type_inference").to_pylist()
    expected_columns = [
        column
        for column in inferred
        if column["feed"] == SHIPMENTS.name and column["value_count"]
    ]

    assert all(column_stats[name].column_type for name in SHIPMENTS.columns)
    for expected in expected_columns:
        actual = column_stats[expected["column_name"]]
        assert actual.loaded_values + actual.rescued_values == expected["value_count"]
        if actual.column_type:
            assert (actual.column_type, actual.rescued_values) == (
                expected["inferred_type"],
                expected["misfit_count"],
            )
