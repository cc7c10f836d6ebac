"""Check that every query with a SQL equivalent matches its SQL file on both generated and messy data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from supplyweave.queries import plain_sql
from supplyweave.queries.catalogue import QUERIES
from tests.support.results import assert_rows_equal, run_plain_sql, collect_records

SQL_QUERY_NAMES = sorted(QUERIES.keys() & plain_sql.names())


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures for the selected cases' Spark and SQL results. Small jobs mostly wait, so they run concurrently."""

    def run_spark_and_sql(landing_dir, name):
        return collect_records(QUERIES[name](spark, landing_dir)), run_plain_sql(
            name, landing_dir
        )

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(
            run_spark_and_sql, request.getfixturevalue(case["data"]), case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["generated_dir", "messy_dir"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(outcomes, name, data):
    actual, expected = outcomes.pop((data, name)).result()
    assert expected, "the data must give the query something to find"
    assert_rows_equal(actual, expected)
