"""Tests that catalog queries match their reference SQL statements."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from trendmill.queries import catalog

QUERIES = catalog()
SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def compare(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_BY_QUERY[name], data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        dataset: request.getfixturevalue(dataset) for _, dataset in selected_cases
    }
    shared_sessions = {dataset: spark.newSession() for dataset in data_dirs}

    def get_session(name, dataset):
        """Return a session, isolating queries that would overwrite each other's SQL functions."""
        return (
            spark.newSession() if name.startswith("sql_") else shared_sessions[dataset]
        )

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(
            compare, get_session(name, dataset), name, data_dirs[dataset]
        )
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
