"""Check the physical plan properties that determine performance at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from tillhouse.facts import ORDER_ITEMS, SHIPMENTS
from tillhouse.jobs import summary
from tillhouse.jobs.summary import summarize
from tillhouse.model import GoldModel
from tillhouse.operators import joins
from tillhouse.operators.baskets import count_pairs
from tillhouse.operators.joins import compute_key_bounds
from tillhouse.plans import catalog, history
from tillhouse.session import configured
from tillhouse.streaming.gold import gold_table


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_field(plan: str, label: str) -> str:
    return re.search(rf"^{label}: (.*)$", plan, re.MULTILINE)[1]


@pytest.fixture
def model(spark, odd_archive) -> GoldModel:
    return GoldModel.from_archive(spark, odd_archive)


def test_summary_prunes_columns_and_reduces_before_each_shuffle(model):
    plan = explain_plan(summarize(model.lines))

    assert not re.search(
        "coupon_code|channel|rescued_data|file_path|customer_id",
        get_plan_field(plan, "ReadSchema"),
    )
    assert all(
        f"IsNotNull({name})" in get_plan_field(plan, "PushedFilters")
        for name in ORDER_ITEMS.key
    )
    operators = re.findall(
        r"^\(\d+\) (WindowGroupLimit|HashAggregate|Exchange)", plan, re.MULTILINE
    )
    assert operators == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_version_filter_is_pushed_down(spark, odd_archive):
    plan = explain_plan(
        history.silver_snapshot_at_version(spark, odd_archive, version=7)
    )
    assert "LessThanOrEqual(commit_version,7)" in get_plan_field(plan, "PushedFilters")


def test_table_scan_uses_partition_pruning_and_key_range_pushdown(spark, lake, model):
    gold = gold_table(spark, SHIPMENTS, lake.path("gold", SHIPMENTS.name))
    gold.merge(model.shipments)
    key_bounds = compute_key_bounds(spark.range(5, 9).toDF("order_id"), ["order_id"])
    plan = explain_plan(
        gold.read(with_month=True)
        .filter(key_bounds.contains)
        .filter("month = DATE '2025-09-01'")
    )

    assert "2025-09-01" in get_plan_field(plan, "PartitionFilters")
    assert (
        "GreaterThanOrEqual(order_id,5), LessThanOrEqual(order_id,8)"
        in get_plan_field(plan, "PushedFilters")
    )


@pytest.mark.parametrize(
    ("name", "months"),
    [
        ("daily_summary_refresh", r"month#\d+ >= 2025-11-01"),
        ("daily_summary_catch_up", r"month#\d+ IN"),
    ],
)
def test_incremental_summary_prunes_gold_partitions(spark, mixed_archive, name, months):
    with patch.object(summary, "summarize", wraps=summarize) as summarize_spy:
        catalog()[name](spark, mixed_archive)
    initial_df, incremental_df = (lines for (lines,), _ in summarize_spy.call_args_list)

    assert re.search(
        months, get_plan_field(explain_plan(incremental_df), "PartitionFilters")
    )
    assert incremental_df.count() < initial_df.count() / 2


def test_small_dimensions_are_broadcast(spark, odd_archive):
    assert "SortMergeJoin" not in explain_plan(
        catalog()["snowflake_order_items"](spark, odd_archive)
    )


@pytest.mark.parametrize(
    "name",
    [
        "snowflake_order_items",
        "snowflake_returns",
        "revenue_by_category_brand",
        "revenue_dashboard_cube",
        "list_price_variance",
        "daily_sales_trend",
        "cohort_retention",
        "orphan_key_check",
    ],
)
def test_large_tables_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, odd_archive, name
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(catalog()[name](spark, odd_archive))
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)


@pytest.mark.parametrize(
    "name", ["snowflake_order_items", "snowflake_returns", "revenue_dashboard_cube"]
)
def test_hot_key_detection_does_not_recompute_fact_tables(spark, odd_archive, name):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch.object(joins, "hot_keys", wraps=joins.hot_keys) as hot_keys_spy:
            catalog()[name](spark, odd_archive)

    plans = {
        tuple(join_keys): explain_plan(df)
        for (df, join_keys), _ in hot_keys_spy.call_args_list
    }
    fact_plans = [
        plan
        for plan in plans.values()
        if re.search("raw_order_items|raw_returns", plan)
    ]
    assert ("customer_id",) in plans and not re.search(
        "Window|Join|Aggregate", "".join(fact_plans)
    )


def test_count_pairs_runs_in_jvm_with_partial_aggregation(spark):
    plan = explain_plan(
        count_pairs(
            spark.range(9).selectExpr("sequence(id, 600) AS items", "id AS weight"),
            min_count=2,
        )
    )
    assert "partial_sum(weight" in plan and not re.search("Python|Arrow", plan)
