"""Compare every query that has an exact result with its independent SQL reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterline.catalog import QUERIES, sql_files
from tests.compare import assert_same_table, compute_expected_table
from tests.sessions import LARGE_DATA_SETTINGS, new_session

SETTINGS_BY_DATASET = {
    "sample": {},
    "hostile": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since each uses only one core on small tables."""

    def run_case(name, session, data_dir):
        return QUERIES[name](session, data_dir).toArrow(), compute_expected_table(
            data_dir, name
        )

    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name, dataset = item.callspec.params["name"], item.callspec.params["tables"]
            session = new_session(spark, SETTINGS_BY_DATASET[dataset])
            data_dir = request.getfixturevalue(f"{dataset}_dir")
            futures[name, dataset] = pool.submit(run_case, name, session, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql_files()])
@pytest.mark.parametrize("tables", SETTINGS_BY_DATASET)
def test_query_matches_reference_sql(results, name, tables):
    actual, expected = results[name, tables].result()
    assert expected.num_rows > 0 or tables != "hostile"
    assert_same_table(actual, expected)
