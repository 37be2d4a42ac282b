"""Compare each query's result with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from medalake import catalog, sql
from tests.compare import assert_matches_sql
from tests.settings import as_if_huge

QUERIES = catalog.discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if sql.build_statement(query)
]
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - set(QUERIES_WITH_SQL))

# Scenario name -> (dataset fixture name, whether to force large-table plans).
SCENARIOS = {
    "awkward": ("awkward_dir", False),
    "awkward_as_if_huge": ("awkward_dir", True),
    "sample": ("sample_dir", False),
    "empty": ("empty_dir", False),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(spark, request):
    """Compare the selected queries with their SQL and return the futures by query name.

    Comparisons run concurrently because a single query leaves most cores idle.
    """
    dataset_fixture, is_huge = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(dataset_fixture)
    test_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)

    def check_query(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), QUERIES[name], data_dir)

    with as_if_huge(spark) if is_huge else nullcontext(), ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
