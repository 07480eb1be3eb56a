"""Compare every exact query with its DuckDB reference SQL on realistic and edge-case datasets."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from stockcast.plans.catalog import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since Spark mostly idles between stages on tables this small."""

    def compare(name, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()
