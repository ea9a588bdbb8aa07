"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from itertools import pairwise
from pathlib import Path
from typing import TypeVar
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.statements import statement
from tillhouse.sources import storage

Result = TypeVar("Result")
RUN_TIMES = (datetime(2025, 9, 1), datetime(2025, 12, 1))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL on in-process DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB and return its result."""
    return run_sql(data_dir, statement(query_name))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def non_floats_first_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=non_floats_first_key
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected


def _column_types(table: pa.Table) -> list[str]:
    return [
        f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)
        for dtype in table.schema.types
    ]


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_reference(actual: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that a stored table matches the named reference query. Lineage columns and numeric types may differ."""
    expected = run_reference_query(data_dir, query_name)
    columns = [
        f"double({column.name})" if column.type == pa.float64() else column.name
        for column in expected.schema
    ]
    assert expected.num_rows > 0
    assert_same_table(actual.selectExpr(*columns), expected)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def parse_table(spark: SparkSession, schema: str, text: str) -> DataFrame:
    """Parse whitespace-delimited text into a DataFrame, with one row per line and ``-`` for null."""
    names, dtypes = zip(*(column.split() for column in schema.split(", ")))
    rows = [
        [None if value == "-" else value for value in line.split()]
        for line in text.strip().splitlines()
    ]
    string_table = pa.table(
        [pa.array(column, pa.string()) for column in zip(*rows, strict=True)], names
    )
    return spark.createDataFrame(string_table).selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in zip(names, dtypes))
    )


def assert_rows(actual: DataFrame, expected_text: str) -> None:
    """Assert that ``actual`` has exactly the rows in ``expected_text``, given in ``parse_table`` format."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in actual.dtypes)
    assert_same_table(
        actual, parse_table(actual.sparkSession, schema, expected_text).toArrow()
    )


def deliver_in_batches(
    data_dir: str,
    table_name: str,
    output_dir: str,
    split_col: str = "ingested_at",
    cuts: Sequence = RUN_TIMES,
    late: bool = False,
) -> Iterator[str]:
    """Copy an archived table to ``output_dir`` in batches split on ``split_col``, yielding the directory after each.

    If ``late`` is set, the first batch is written last to simulate late-arriving data.
    """
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    first, *rest = pairwise([None, *cuts, None])
    for batch_index, (lower_bound, upper_bound) in enumerate(
        [*rest, first] if late else [first, *rest]
    ):
        batch = (
            source_table
            if lower_bound is None
            else source_table.filter(pc.field(split_col) >= lower_bound)
        )
        batch = (
            batch
            if upper_bound is None
            else batch.filter(pc.field(split_col) < upper_bound)
        )
        pq.write_table(batch, f"{output_dir}/{batch_index}.parquet")
        yield output_dir


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def run_with_crashes(job: Callable[..., Result], *args: object) -> Result:
    """Run a job, injecting a crash right after its first commit to each table and restarting it until it completes."""
    original_publish = storage.publish
    crashed_dirs = set()

    def publish_and_crash(spark, staging_path: str, target_path: str) -> None:
        original_publish(spark, staging_path, target_path)
        if Path(target_path).parent not in crashed_dirs:
            crashed_dirs.add(Path(target_path).parent)
            raise SimulatedCrash("killed by the test")

    with patch.object(storage, "publish", publish_and_crash):
        while True:
            try:
                return job(*args)
            except (SimulatedCrash, StreamingQueryException) as error:
                if "killed by the test" not in str(error):
                    raise
