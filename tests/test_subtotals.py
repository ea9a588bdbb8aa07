"""Check on synthetic data that cube distinct counts are exact and do not shuffle each value once per subtotal."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_table
from tests.test_query_plans import explain_plan
from tillhouse.operators.subtotals import SUMMED_OVER, cube_distinct, partial_cube

DIMENSION_COLUMNS = ["country", "quarter", "channel"]


def make_sales(
    spark: SparkSession, num_rows: int, buyer_expr: str, num_partitions: int = 2
) -> DataFrame:
    """Generate sales with every row duplicated and some nulls in the currency and each dimension column."""
    columns = (
        f"nullif(pmod(hash(id, '{name}'), 3), 0) AS {name}"
        for name in ["currency", *DIMENSION_COLUMNS]
    )
    ids = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "id DIV 2 AS id"
    )
    return ids.selectExpr(*columns, f"bigint({buyer_expr}) AS buyer")


def buyer_shuffle_keys(df: DataFrame) -> list[str]:
    plan = explain_plan(
        cube_distinct(df, ["currency"], DIMENSION_COLUMNS, "buyer", "total")
    )
    return [
        keys
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
        if "buyer#" in keys
    ]


@pytest.mark.parametrize(
    ("count", "buyer"),
    [
        (0, "id"),
        (50, "NULL"),
        (600, "id"),
        (3000, "if(id % 5 = 0, 1, nullif(id % 900, 7))"),
    ],
    ids=[
        "no rows",
        "no buyers",
        "one cell each",
        "returning buyers and a guest account",
    ],
)
def test_buyers_are_counted_once_in_every_subtotal(spark, count, buyer):
    df = make_sales(spark, count, buyer)
    non_null_df = df.filter("buyer IS NOT NULL")
    expected = partial_cube(
        non_null_df,
        ["currency"],
        DIMENSION_COLUMNS,
        F.count_distinct("buyer").alias("total"),
    )
    assert_same_table(
        cube_distinct(df, ["currency"], DIMENSION_COLUMNS, "buyer", "total"),
        expected.toArrow(),
    )


def test_buyers_are_not_shuffled_after_cube_expansion(spark):
    shuffles = buyer_shuffle_keys(make_sales(spark, 100, "id % 9"))
    assert len(shuffles) == 2 and not re.search(
        f"grouping_id|{SUMMED_OVER}", "".join(shuffles)
    )


@pytest.mark.parametrize("partitions", [2, 20])
def test_cube_expansion_parallelism_scales_with_input_partitions(spark, partitions):
    assert buyer_shuffle_keys(make_sales(spark, 100, "id % 9", partitions))[
        -1
    ].endswith(f", {8 * partitions}")
