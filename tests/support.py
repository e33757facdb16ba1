"""Helpers for building small test tables and comparing results."""

import inspect
import io
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakewatch.schemas import INPUT_TABLES, TRANSACTIONS
from stakewatch.session import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS

START = datetime(2024, 3, 1)

# Force the large-table code paths on small inputs: split keys into slices and disable broadcasts.
LARGE_TABLE_CONF = {
    MIN_SLICE_ROWS: 4,
    MAX_BROADCAST_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def shared_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def at(minutes: float | None) -> datetime | None:
    return None if minutes is None else START + timedelta(minutes=minutes)


def transaction(row_id, user=1, amount=None, minutes=0, fraud=False) -> tuple:
    return (row_id, user, money(amount), at(minutes), fraud)


def arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema=TRANSACTIONS
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_transactions_with_amounts(spark: SparkSession, amounts: Iterable) -> DataFrame:
    """Build transactions for a single user, one minute apart, with ids starting at 1."""
    return make_df(
        spark,
        [transaction(n, 1, amount, n) for n, amount in enumerate(amounts, start=1)],
    )


def add_file(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append a Parquet part file to a table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_index:03}.parquet"
    pq.write_table(arrow_table(rows, INPUT_TABLES[table_name]), path)
    # The streaming file source orders files by modification time, so it must increase per file.
    os.utime(path, (1e9 + part_index, 1e9 + part_index))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in INPUT_TABLES:
        add_file(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(query) -> str | None:
    """Return the reference SQL defined in the query's module, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def rows_scanned(df: DataFrame) -> int:
    """Return the number of rows a simple filtered scan reads from files after data skipping."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def _task_metrics(spark: SparkSession, job: Callable[[], object]) -> Iterator:
    """Run ``job`` and yield Spark's metrics for each of its tasks."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    for stage_id in {
        stage_id for job_info in job_infos for stage_id in job_info.stageIds
    }:
        tasks = status_store.taskList(stage_id, 0, 100_000).iterator()
        while tasks.hasNext():
            yield tasks.next().taskMetrics().get()


def max_task_shuffle_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the maximum number of shuffle records read by a single task."""
    tasks = _task_metrics(spark, job)
    return max((task.shuffleReadMetrics().recordsRead() for task in tasks), default=0)


def rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of input records read."""
    return sum(task.inputMetrics().recordsRead() for task in _task_metrics(spark, job))


def rows_shuffled(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of shuffle records written."""
    return sum(
        task.shuffleWriteMetrics().recordsWritten()
        for task in _task_metrics(spark, job)
    )


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> list:
    non_float_key = [
        (value is None, value) if not isinstance(value, float) else () for value in row
    ]
    return [non_float_key, [value for value in row if isinstance(value, float)]]


def _agree(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order. Only floats are compared with a tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(map(_agree, got, want)), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, actual.column_names
    for got, want in zip(actual.schema, expected.schema):
        assert got.type == want.type or pa.types.is_list(got.type), f"{got} != {want}"
    assert_same_rows(actual, expected)
