"""Tests that each query with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linemill.queries import all_queries, get_reference_sql
from linemill.session import settings
from tests.support import LARGE_INPUT_CONF, assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

# Spark config overrides, keyed by dataset fixture name.
DATASET_CONFIGS = {"supplied": {}, "awkward": LARGE_INPUT_CONF, "empty": {}}


@pytest.fixture(scope="module", params=DATASET_CONFIGS)
def comparisons(request, spark):
    """Run the selected SQL comparisons on one dataset and yield their futures by query name.

    The comparisons run concurrently because small queries spend most of their time waiting.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_names = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, data_dir),
            data_dir,
            get_reference_sql(QUERIES_WITH_SQL[name]),
        )

    with settings(spark, DATASET_CONFIGS[request.param]), ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(compare, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in all_queries().values())
