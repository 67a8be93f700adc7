"""Run every query on regular, edge-case and empty tables, comparing with DuckDB where reference SQL exists."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ordermill.queries.index import all_queries
from ordermill.queries.sql import duckdb_sql, has_sql
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.settings import LARGE_DATA_CONF, changed_settings

CONCURRENT_QUERIES = 5


def _assert_query_result(spark, folder: str, name: str, expect_empty: bool) -> None:
    result = all_queries()[name](spark, folder)
    if has_sql(name):
        assert_matches_sql(result, duckdb_sql(name), folder)
    else:
        assert (collect_sorted_rows(result) == []) == expect_empty


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def checks(request, spark, data_dir, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected checks for one dataset concurrently, since a single check leaves most cores idle.

    The edge-case dataset uses the large-data config, so both small- and large-data plans are compared with SQL.
    """
    dataset = request.param
    generated = {"odd": generate_edge_case_rows(seed=1), "empty": {}}
    folder = (
        write_tables(tmp_path_factory.mktemp(dataset), generated[dataset])
        if dataset in generated
        else data_dir
    )
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    names = [case["name"] for case in selected_cases if case["checks"] == dataset]
    with changed_settings(spark, LARGE_DATA_CONF if dataset == "odd" else {}):
        pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
        yield {
            name: pool.submit(
                _assert_query_result, spark, folder, name, dataset == "empty"
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", all_queries())
def test_query(checks, name):
    checks[name].result()
