"""Parquet tables with atomic commits.

Every write goes to a new directory, ``commit=<number>/write=<kind>-<label>-<attempt>``, and is
committed only once Spark writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so an
interrupted job leaves the previous snapshot readable and readers get snapshot isolation.
Concurrent writers are not supported.
"""

import math
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from stakewatch import schemas
from stakewatch.partitioning.joins import fits_broadcast, null_safe_join, get_new_rows
from stakewatch.sources.files import find, list_partition_numbers

# Row-level actions for `Table.apply`.
INSERT = "insert"
UPSERT = "upsert"
DELETE = "delete"

# The `compact_after` threshold for tables that receive many small writes.
FREQUENT_CHANGES = 32

_ACTION = "_action"
_LABEL = r"[A-Za-z0-9_.]*"
_MARKER = re.compile(
    rf"(.*/commit=(\d+)/write=(full|append|change|merge)-({_LABEL})-\w+)/_SUCCESS"
)


class Commit(NamedTuple):
    """A completed write: a ``full`` snapshot, an ``append``, a keyed ``change`` or a ``merge``.

    A merge contains the rows of all earlier appends, starting at the commit number in its label.
    """

    number: int
    kind: str
    label: str
    path: str

    @property
    def first(self) -> int:
        """The earliest commit number that this commit covers."""
        if self.kind == "merge":
            return int(self.label)
        return 0 if self.kind == "full" else self.number


def _read_commits(
    spark: SparkSession, path: str, number: int | str = "*"
) -> list[Commit]:
    matches = map(
        _MARKER.fullmatch, find(spark, path, f"commit={number}/write=*/_SUCCESS")
    )
    commits = sorted(Commit(int(m[2]), m[3], m[4], m[1]) for m in matches if m)
    if len({commit.number for commit in commits}) < len(commits):
        raise RuntimeError(
            f"Two jobs wrote to {path} at once; keep one write per commit."
        )
    return commits


def _get_active_commits(
    spark: SparkSession, path: str, below: float = math.inf
) -> list[Commit]:
    """Return a snapshot's commits, searching newest first to avoid opening superseded ones."""
    commits: list[Commit] = []
    for number in sorted(list_partition_numbers(spark, path, "commit"), reverse=True):
        if number < below and (found := _read_commits(spark, path, number)):
            commits, below = found + commits, found[0].first
    return commits


class Table:
    """A versioned Parquet table with a declared schema.

    ``key`` identifies the rows to upsert or delete, using null-safe equality. ``audit`` declares
    optional lineage columns. They are committed together with each row, so a loader can always
    tell what it has already loaded. ``compact_after`` caps the number of commits that a read has
    to combine; ``arrange`` sets the layout of the rows rewritten during compaction.

    Every write returns its rows, read back from storage. A write with a ``label`` is idempotent:
    a retry returns the rows of the original commit. With ``compact_after``, this holds only until
    later writes cause that commit to be compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        audit: StructType | None = None,
        compact_after: int | None = None,
        arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._audited = StructType([*schema, *(audit or ())])
        self._compact_after = compact_after
        self._arrange = arrange

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return _read_commits(self.spark, self.path)

    def current(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        return _get_active_commits(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.current())

    def has_written(self, label: str) -> bool:
        return self._labelled(label, self.current()) is not None

    def _labelled(
        self, label: str | None, active_commits: list[Commit]
    ) -> Commit | None:
        if not label:
            return None
        candidates = active_commits if self._compact_after else self.commits()
        return next(
            (c for c in candidates if c.label == label and c.kind != "merge"), None
        )

    def superseded(self) -> list[str]:
        """Return the directories of superseded commits, for a retention policy to clean up."""
        all_commits = self.commits()
        active_commits = self.current()
        return [commit.path for commit in all_commits if commit not in active_commits]

    def read(self, audit: bool = False, before: str | None = None) -> DataFrame:
        """Read the current snapshot, which is empty if the table has never been written.

        If a commit labelled ``before`` exists, read the snapshot preceding it instead, so a step
        retried after a failure sees the same data as its first attempt.
        """
        commits = self.current()
        if labelled_commit := self._labelled(before, commits):
            return self.read_at(labelled_commit.number - 1, audit)
        return self._state(commits, audit)

    def read_at(self, number: int, audit: bool = False) -> DataFrame:
        """Read the snapshot as of commit ``number``, inclusive."""
        return self._state(
            _get_active_commits(self.spark, self.path, below=number + 1), audit
        )

    def _state(self, commits: list[Commit], audit: bool) -> DataFrame:
        df = self._scan(commits)
        change_commits = [commit for commit in commits[1:] if commit.kind == "change"]
        if change_commits:
            changes_df = self._scan(change_commits).filter(col(_ACTION) != INSERT)
            latest_changes_df = changes_df.groupBy(*self.key).agg(
                F.max("commit").alias("_newest")
            )
            if fits_broadcast(changes_df.select(self.key)):
                latest_changes_df = broadcast(latest_changes_df)
            df = null_safe_join(df, latest_changes_df, self.key, "left").filter(
                col("_newest").isNull() | (col("commit") >= col("_newest"))
            )
        if any(commit.kind == "change" for commit in commits):
            df = df.filter(~col(_ACTION).eqNullSafe(DELETE))
        return df.select((self._audited if audit else self.schema).names)

    def rows_of(self, *commits: Commit) -> DataFrame:
        """Return the rows written by ``commits``, including audit columns."""
        return self._scan(commits).select(self._audited.names)

    def summarise(self, commits: Sequence[Commit], *agg_exprs: Column) -> DataFrame:
        """Aggregate the rows of ``commits`` by ``commit`` number. Empty commits are omitted."""
        return self._scan(commits).groupBy("commit").agg(*agg_exprs)

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            self.replace(rows)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        return self._write("full", rows, label)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        return self._write("append", rows, label)

    def append_unseen(
        self, rows: DataFrame, key: str = "id", label: str = ""
    ) -> DataFrame:
        """Deduplicate ``rows`` and append those whose ``key`` is not yet in the table."""
        new_df = (
            get_new_rows(rows, self.read(), key) if self.exists() else rows.distinct()
        )
        return self.append(new_df, label)

    def upsert(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Insert ``rows``, replacing existing rows with the same key. Only ``rows`` are written."""
        return self.apply(rows, lit(UPSERT), label)

    def apply(self, rows: DataFrame, action: Column, label: str = "") -> DataFrame:
        """Insert, upsert or delete each row by its ``action``. Keys match earlier commits only."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to change rows by.")
        return self._write("change", rows, label, action.alias(_ACTION))

    def compact(self) -> None:
        """Rewrite the current snapshot as a single commit, so reads need only a plain scan."""
        if len(self.current()) > 1:
            self.replace(self._arrange(self.read(audit=True)))

    def _fold(self, commits: list[Commit]) -> None:
        """Compact the active commits. Appends are merged in tiers that span similarly many commits.

        Tiering means each row is rewritten only a logarithmic number of times as the table grows.
        """
        if any(commit.kind == "change" for commit in commits):
            return self.compact()
        start = max(len(commits) - 2, 0)
        last = commits[-1].number
        while (
            start
            and last - commits[start - 1].first <= 2 * (last - commits[start].first) + 1
        ):
            start -= 1
        merged_df = self._arrange(self.rows_of(*commits[start:]))
        self._write("merge", merged_df, str(commits[start].first))

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        read_schema = schemas.schema(
            self._audited, **{_ACTION: schemas.TEXT, "commit": schemas.COUNT}
        )
        if not commits:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in read_schema
            )
            return self.spark.range(1).select(*null_columns).filter(lit(False))
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*(commit.path for commit in commits))

    def _write(
        self, kind: str, rows: DataFrame, label: str, *extra_columns: Column
    ) -> DataFrame:
        if not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '.': {label!r}"
            )
        commits = self.current()
        if labelled_commit := self._labelled(label, commits):
            return self.rows_of(labelled_commit)
        if kind in ("append", "change") and 0 < (self._compact_after or 0) <= len(
            commits
        ):
            self._fold(commits)
            commits = self.current()
        number = commits[-1].number + 1 if commits else 0
        commit_path = (
            f"{self.path}/commit={number}/write={kind}-{label}-{uuid.uuid4().hex[:12]}"
        )
        column_names = {*self.schema.names, *rows.columns}
        columns = [
            col(f.name).cast(f.dataType)
            for f in self._audited
            if f.name in column_names
        ]
        writer = rows.select(*columns, *extra_columns).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            commit_path
        )
        return self.rows_of(Commit(number, kind, label, commit_path))


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows`` and read them back."""
    return Table(rows.sparkSession, path, rows.schema).replace(rows)


def is_published(spark: SparkSession, path: str) -> bool:
    return bool(_get_active_commits(spark, path))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot published at ``path``."""
    commits = _get_active_commits(spark, path)
    if not commits or commits[-1].kind != "full":
        raise FileNotFoundError(f"No result is published at {path}")
    return spark.read.parquet(commits[-1].path)
