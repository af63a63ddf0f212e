"""Tests that each query with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pyarrow as pa
import pytest

from tests.helpers import QUERIES, assert_same_rows, run_sql
from tillbook.definitions import load_sql_definitions

DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. Small queries mostly wait, so run them concurrently."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(5) as pool:
        futures = {}
        for name, dataset in cases:
            with suppress(pytest.skip.Exception):
                futures[name, dataset] = pool.submit(
                    run_query, name, request.getfixturevalue(dataset)
                )
        yield futures
        pool.shutdown(cancel_futures=True)


def get_normalized_schema(table):
    return [
        (field.name, "instant" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data", "odd_data"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(results, request, name, dataset):
    expected = run_sql(DEFINITIONS[name], request.getfixturevalue(dataset))
    actual = results[name, dataset].result()
    assert get_normalized_schema(actual) == get_normalized_schema(expected)
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("dataset", ["empty_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, empty_data, name, dataset):
    if name in DEFINITIONS:
        expected = run_sql(DEFINITIONS[name], empty_data)
    else:
        expected = (
            [("all", None, None, 0, 0)] if name == "approx_distinct_customers" else []
        )
    assert_same_rows(results[name, dataset].result(), expected)
