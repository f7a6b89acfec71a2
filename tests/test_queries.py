"""Tests that each query with a reference SQL statement returns exactly the same result."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from panelkeeper.queries import sql
from panelkeeper.queries.catalog import all_queries
from tests.market import get_file_mtimes
from tests.sql_check import assert_matches_statement

QUERIES = all_queries()


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Submit the selected queries concurrently up front, because small jobs leave cores idle."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = sorted({item.callspec.params["name"] for item in module_items})
    input_mtimes = get_file_mtimes(data_dir)
    pool = ThreadPoolExecutor(4)
    yield {
        n: pool.submit(lambda n=n: QUERIES[n](spark, data_dir).toArrow())
        for n in query_names
    }
    pool.shutdown(cancel_futures=True)
    assert get_file_mtimes(data_dir) == input_mtimes


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(results, data_dir, name):
    assert_matches_statement(results[name].result(), data_dir, name)
