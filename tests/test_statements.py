"""Every query with a reference SQL statement must exactly match DuckDB's result for that statement."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from tillhouse.plans import catalog
from tillhouse.plans.statements import list_sql_queries


@pytest.fixture(scope="module")
def results(request, spark, mixed_archive) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str):
        return catalog()[name](spark.newSession(), mixed_archive).toArrow()

    tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_statement"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


def test_queries_have_docstrings_and_sql_statements_are_in_catalog():
    assert all(inspect.getdoc(query) for query in catalog().values())
    assert set(list_sql_queries()) <= set(catalog())
