"""Compare each SQL-expressible query to its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, build_sql_query_params

QUERIES = build_sql_query_params(
    "tallyworks.plans.sales.queries",
    "tallyworks.plans.rides.queries",
    "tallyworks.plans.rentals.queries",
    "tallyworks.plans.rentals.listings",
    "tallyworks.plans.packages.queries",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(tables, query, sql):
        assert_matches_sql(query(spark, data_dirs[tables]), sql, data_dirs[tables])

    cases = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case.id: pool.submit(compare, **case.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_reference_sql(request, comparisons, tables, query, sql):
    comparisons[request.node.callspec.id].result()
