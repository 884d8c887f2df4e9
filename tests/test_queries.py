"""Tests comparing catalog queries with their reference SQL on typical, adversarial and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.catalog import QUERIES
from orderloom.statements import duckdb_sql, list_statement_files
from tests.support import assert_tables_equal, connect_duckdb

SESSION_FIXTURE_BY_DATA_DIR = {
    "small_dir": "spark",
    "hostile_dir": "crowded",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected cases, run concurrently because one small query leaves most cores idle."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params for item in module_items if "results" in item.fixturenames
    ]

    def run_query(name, spark, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query,
            case["name"],
            *map(
                request.getfixturevalue,
                (SESSION_FIXTURE_BY_DATA_DIR[case["folder"]], case["folder"]),
            )
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in list_statement_files()]
)
@pytest.mark.parametrize("folder", SESSION_FIXTURE_BY_DATA_DIR)
def test_query_matches_reference_sql(request, results, folder, name):
    expected = (
        connect_duckdb(request.getfixturevalue(folder))
        .sql(duckdb_sql(name))
        .to_arrow_table()
    )
    assert_tables_equal(results[name, folder].result(), expected)
    assert expected.num_rows > 0 or folder != "hostile_dir"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in list_statement_files()]
)
@pytest.mark.parametrize("folder", ["hostile_dir", "empty_dir"])
def test_approximate_query_returns_rows_unless_input_is_empty(results, folder, name):
    assert (results[name, folder].result().num_rows > 0) == (folder == "hostile_dir")
