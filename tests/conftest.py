from collections.abc import Callable

import pytest

from stakewatch.session import session_builder
from stakewatch.sources.table import Table
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_TABLE_CONF, write_tables

# The tests run thousands of tiny queries, all too short to benefit from the optimising JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("stakewatch-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_TABLE_CONF)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def despite_stops(monkeypatch):
    """Run a job, injecting a failure after each distinct table write and restarting it each time."""
    original_write, seen_writes = Table._write, set()

    def write_then_fail(table, kind, rows, label, *extra_columns):
        written_df = original_write(table, kind, rows, label, *extra_columns)
        if (table.path, kind, label) not in seen_writes:
            seen_writes.add((table.path, kind, label))
            raise RuntimeError("planned stop")
        return written_df

    def run_with_restarts(job: Callable):
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_then_fail)
            for _ in range(20):
                try:
                    return job()
                except Exception as error:
                    if "planned stop" not in str(error):
                        raise
        pytest.fail("The job keeps finding something new to write.")

    return run_with_restarts
