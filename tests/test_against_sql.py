"""Test that every query with a SQL equivalent returns the same rows, columns and types as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from exposurelink.plans.listing import QUERIES, equivalent_sql
from tests.helpers import assert_tables_equal, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if equivalent_sql(name)]

# Planning dominates the runtime of small queries, so run several concurrently.
MAX_CONCURRENT_QUERIES = 6


def check(spark, name, data_dir):
    actual, expected = QUERIES[name](spark, data_dir).toArrow(), run_sql(
        data_dir, equivalent_sql(name)
    )
    if "analysis_timestamp" in expected.column_names:
        assert actual["analysis_timestamp"].null_count == 0
        assert len(actual["analysis_timestamp"].unique()) <= 1
        actual, expected = (
            table.drop_columns("analysis_timestamp") for table in (actual, expected)
        )
    assert_tables_equal(actual, expected)
    return actual.num_rows


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir, empty_dir):
    """Submit the comparison for each selected test and yield the futures, keyed by query name and dataset."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                check, spark, case["name"], data_dirs[case["data"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(checks, name, data):
    row_count = checks[name, data].result()
    assert row_count > 0 or data == "empty"
