"""Parity tests for every query that has a DuckDB reference implementation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.compare import assert_matches_sql
from tillwatch.plans import named_queries

# Fixture names of the Spark session and data directory for each scenario.
SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("strained", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def discover_sql_queries() -> dict[str, tuple[Callable, str]]:
    """Find the queries that have a matching SQL constant in their sibling `*_sql` module."""
    sql_queries = {}
    for name, query in named_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            sql_queries[name] = query, sql
    return sql_queries


SQL_QUERIES = discover_sql_queries()


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name, session, data_dir):
        query, sql = SQL_QUERIES[name]
        assert_matches_sql(query(session, data_dir), sql, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["scenario"]): pool.submit(
            compare,
            case["name"],
            *map(request.getfixturevalue, SCENARIOS[case["scenario"]]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_query_matches_reference_sql(comparisons, scenario, name):
    comparisons[name, scenario].result()
