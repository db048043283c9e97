"""Every query with a DuckDB SQL spec returns exactly the same rows as that spec."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shiftlens.catalog import discover_queries
from tests.support.compare import SQL_SPECS, assert_same_table, run_sql_spec

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def answers(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently as planning dominates small queries."""

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    dependent_tests = (
        test for test in module_tests if request.fixturename in test.fixturenames
    )
    query_names = dict.fromkeys(
        test.callspec.params["name"] for test in dependent_tests
    )
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_SPECS)
def test_query_matches_sql_spec(answers, data_dir, name):
    assert_same_table(answers[name].result(), run_sql_spec(name, data_dir))
