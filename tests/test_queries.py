"""Test every query on typical, edge-case and empty tables against its reference SQL.

Queries without reference SQL are only checked for whether they return rows on edge-case and empty tables.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from spokeslice.catalogue import discover_queries, plain_sql
from tests.support import assert_same_table, expected_result

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the queries for all selected tests concurrently, since planning dominates run time on tables this small."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dirs, name, tables):
    assert_same_table(
        results[name, tables].result(),
        expected_result(QUERIES[name], data_dirs[tables]),
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_rows_unless_input_is_empty(results, name, tables):
    is_column_profile = name == "approx_sales_column_profile"
    assert (results[name, tables].result().num_rows > 0) == (
        tables != "empty" or is_column_profile
    )
