"""Table writes are atomic."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from stakewatch.schemas import ID, TEXT, schema
from stakewatch.sources import table as tables
from stakewatch.sources.scratch import materialize, scratch_path
from stakewatch.sources.table import DELETE, INSERT, Table, publish, read_published
from tests.support import assert_same_rows, make_df

NOTES_SCHEMA = schema(id=ID, note=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/some notes", NOTES_SCHEMA, ["id"])


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, rows, NOTES_SCHEMA)


def test_unwritten_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().isEmpty() and table.read().dtypes == [
        ("id", "bigint"),
        ("note", "string"),
    ]


def test_changes_apply_in_order_with_null_safe_keys(table, notes):
    table.append(notes((1, "a"), (2, "b"), (None, "c")))
    table.upsert(notes((1, None), (None, "d"), (3, "e")))
    table.apply(notes((2, "b"), (3, "e")), lit(DELETE))
    table.apply(notes((3, "back")), lit(INSERT))
    assert_same_rows(table.read(), [(1, None), (None, "d"), (3, "back")])
    assert_same_rows(table.read_at(1), [(1, None), (2, "b"), (None, "d"), (3, "e")])


def test_failed_write_preserves_previous_state(spark, table, notes):
    table.append(notes((1, "a")))
    failing_col = when(col("id") == 7, raise_error("task lost")).otherwise("partial")
    with pytest.raises(Exception, match="task lost"):
        table.replace(spark.range(8, numPartitions=8).withColumn("note", failing_col))
    table.append(notes((2, "b")))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_labelled_write_is_idempotent(table, notes):
    table.append(notes((1, "a")))
    table.append(notes((2, "first try")), "monday")
    assert_same_rows(
        table.append(notes((2, "second try")), "monday"), [(2, "first try")]
    )
    assert_same_rows(table.read(before="monday"), [(1, "a")])
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="label"):
        table.append(notes(), "../elsewhere")


def test_reads_have_snapshot_isolation(table, notes):
    table.create(notes((1, "old")))
    snapshot_df = table.read()
    table.create(notes((1, "ignored")))
    table.replace(notes((1, "new")))
    assert_same_rows(snapshot_df.union(table.read()), [(1, "old"), (1, "new")])


def test_compaction_preserves_rows_audit_columns_and_old_commits(
    spark, tmp_path, notes
):
    table = Table(
        spark, str(tmp_path), NOTES_SCHEMA, ["id"], schema(source=TEXT), compact_after=2
    )
    table.append(notes((1, "a"), (2, "b")).withColumn("source", lit("import")))
    table.upsert(notes((2, "c")))
    table.upsert(notes((3, "d")))
    assert [commit.kind for commit in table.commits()] == [
        "append",
        "change",
        "full",
        "change",
    ]
    assert table.superseded() == [commit.path for commit in table.commits()[:2]]
    assert_same_rows(
        table.read(audit=True), [(1, "a", "import"), (2, "c", None), (3, "d", None)]
    )


def test_compaction_bounds_directories_read_after_many_appends(
    spark, tmp_path, notes, monkeypatch
):
    table = Table(spark, str(tmp_path), NOTES_SCHEMA, compact_after=6)
    for batch_id in range(40):
        table.append(notes((batch_id, "a")).coalesce(1), f"batch_{batch_id}")
        assert len(table.current()) <= 6
    merge_commits = [commit for commit in table.commits() if commit.kind == "merge"]
    assert table.rows_of(*merge_commits).count() < 4 * 40
    table.append(notes((39, "replayed")), "batch_39")
    assert table.read(before="batch_39").count() == 39

    find, markers = tables.find, []
    monkeypatch.setattr(
        tables, "find", lambda *args: markers.extend(find(*args)) or find(*args)
    )
    assert_same_rows(table.read(), [(batch_id, "a") for batch_id in range(40)])
    assert len(markers) <= 6
    assert not {marker.removesuffix("/_SUCCESS") for marker in markers} & set(
        table.superseded()
    )


def test_detects_concurrent_writes(table, notes):
    table.append(notes((1, "a")))
    (write_dir,) = Path(table.path).glob("commit=0/*")
    shutil.copytree(write_dir, write_dir.with_name("write=append--other"))
    with pytest.raises(RuntimeError, match="at once"):
        table.read()


def test_publish_overwrites_previous_output(spark, tmp_path, notes):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    publish(notes((1, "a")), str(tmp_path))
    publish(notes((1, "b")), str(tmp_path))
    assert_same_rows(read_published(spark, str(tmp_path)), [(1, "b")])


def test_materialize_writes_to_shared_checkpoint_dir(spark, notes):
    files = materialize(notes((1, "a"))).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")
