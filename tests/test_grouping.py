"""Large tables are grouped in more tasks rather than larger ones, with the same results. All rows are made up."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_table, collect_sorted, run_reference_query
from tests.test_query_plans import explain_plan
from tillhouse.facts import SHIPMENTS
from tillhouse.operators import grouping
from tillhouse.plans import audits


def patch_rows_per_task(rows: int) -> AbstractContextManager:
    return patch.multiple(grouping, ROWS_PER_TASK=rows, SMALL_BYTES=-1)


def shipments(spark: SparkSession, count: int, order_id: str) -> DataFrame:
    columns = (
        f"{order_id} AS order_id",
        "order_id AS shipment_id",
        "id AS record_id",
        "0 AS ingested_at",
    )
    return spark.range(count).selectExpr(*columns)


def max_partition_rows(rows: DataFrame) -> int:
    return max(
        row["count"]
        for row in rows.select(F.spark_partition_id().alias("id"))
        .groupBy("id")
        .count()
        .collect()
    )


def fixed_partition_shuffle_keys(rows: DataFrame) -> list[str]:
    """The first key column of each shuffle whose number of tasks is set."""
    return re.findall(
        r"hashpartitioning\((\w+)#.*REPARTITION_BY_NUM", explain_plan(rows)
    )


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_deduplication_tasks_do_not_grow_with_the_table(spark, count):
    with patch_rows_per_task(1000):
        assert (
            max_partition_rows(SHIPMENTS.survivors(shipments(spark, count, "id")))
            < 1250
        )


def test_a_busy_key_is_shrunk_before_its_shuffle(spark):
    rows = shipments(spark, 20_000, "least(id, 5000)")
    given = []
    with patch_rows_per_task(1000):
        kept = grouping.reduce_per_key(
            rows,
            SHIPMENTS.key,
            lambda part: given.append(part) or SHIPMENTS.choose(part),
        )

    ordinary, busy = given
    assert max_partition_rows(ordinary) < 1250 and "Exchange" not in explain_plan(busy)
    assert collect_sorted(kept, "order_id", "record_id") == [
        *zip(range(5000), range(5000)),
        (5000, 19_999),
    ]


@pytest.mark.parametrize("count", [0, 5, 3000])
def test_null_keys_and_empty_tables_are_reduced_like_any_other(spark, count):
    rows = shipments(spark, count, "bigint(NULL)")
    with patch_rows_per_task(1000):
        counted = grouping.reduce_per_key(
            rows, ["order_id"], lambda part: part.groupBy("order_id").count()
        )
    assert collect_sorted(counted) == ([(None, count)] if count else [])


def test_foreign_keys_are_checked_in_sized_tasks(spark, mixed_archive):
    with patch_rows_per_task(400):
        checks = audits.orphan_key_check(spark, mixed_archive)
    assert {"value", "order_id", "customer_id", "product_id"} <= set(
        fixed_partition_shuffle_keys(checks)
    )
    assert_same_table(checks, run_reference_query(mixed_archive, "orphan_key_check"))


def test_orders_are_reconciled_in_sized_tasks(spark, mixed_archive):
    with patch_rows_per_task(400):
        orders = audits.order_reconciliation(spark, mixed_archive)
    assert max_partition_rows(orders) < 400
    assert_same_table(
        orders, run_reference_query(mixed_archive, "order_reconciliation")
    )
