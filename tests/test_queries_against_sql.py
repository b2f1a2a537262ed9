"""Test that each query with reference SQL returns the same columns, types and rows as that SQL does in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from censario.cli import available_queries
from tests.support import assert_matches_sql


def _get_reference_sql(query):
    module = f"{query.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), query.__name__.upper(), None
    )


QUERIES = {
    name: query
    for name, query in available_queries().items()
    if _get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir):
    """Yield futures for the selected comparisons, run concurrently because a single small query leaves most cores idle."""
    input_dirs = {"sample": data_dir, "odd": odd_dir}

    def compare(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, input_dirs[tables]),
            input_dirs[tables],
            _get_reference_sql(QUERIES[name]),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
