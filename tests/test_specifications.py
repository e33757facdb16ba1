"""Every query with reference SQL must return the same columns, types and rows as that SQL.

On tables this small, runtime is dominated by single-threaded query planning. The selected queries
for a scenario therefore run concurrently in separate sessions, and each test awaits its own result.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stakewatch.plans.catalog import all_queries
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    shared_data_dir,
    get_reference_sql,
    write_tables,
)

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["shared", "awkward", "empty"])
def scenario(request, awkward_dir, tmp_path_factory) -> tuple[str, dict]:
    """Return a data directory and the session config to read it with."""
    if request.param == "shared":
        return shared_data_dir("sf0.001"), {}
    if request.param == "awkward":
        return awkward_dir, LARGE_TABLE_CONF | {
            "spark.sql.session.timeZone": "Europe/Warsaw"
        }
    return write_tables(tmp_path_factory.mktemp("empty")), {}


@pytest.fixture(scope="module")
def comparisons(request, spark, scenario):
    data_dir, settings = scenario

    def assert_matches_reference(query) -> None:
        session = spark.newSession()
        for setting in settings.items():
            session.conf.set(*setting)
        assert_matches_sql(query(session, data_dir), get_reference_sql(query), data_dir)

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected = dict.fromkeys(test.callspec.params["name"] for test in module_tests)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(assert_matches_reference, QUERIES_WITH_SQL[name])
        for name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
