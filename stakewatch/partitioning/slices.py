"""Split oversized groups into contiguous slices so that window functions run in parallel.

Spark sends a whole window partition to one task, and a house account can hold a third of the
table. Salting would break the ordering, and time buckets fail on bulk loads that share a timestamp.
Slice boundaries (cuts) therefore come from a sample of the full sort key. They are literals in the
query plan, so a retried task assigns each row to the same slice. Boundaries affect task balance
only, never results.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from stakewatch.functions.literals import json_literal, to_json_text
from stakewatch.partitioning.sizing import is_large, repartition_if_large, task_count
from stakewatch.session import min_slice_rows

SLICE = "_slice"
IS_OVERLAP = "_borrowed"

# These cap the sample, the boundary list and every per-slice table, regardless of input size.
MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 64
_MIN_SAMPLE = 4096

# Slices of keyed groups are hash partitioned, which only balances with several slices per task.
_SLICES_PER_TASK = 8


@dataclass(frozen=True, eq=False)
class Slices:
    """Slice boundaries for the groups of a table.

    Rows are grouped by ``keys`` with null-safe equality; without keys the table is one group.
    Each group is sorted by ``order``, ascending with nulls first. The sort key must be unique
    within a group.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    row_count: int = 0
    cut_count: int = 0
    cuts: Column | None = None
    lead_ins: Column | None = None

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        lookback: int = 0,
    ) -> "Slices":
        """Count and sample ``rows`` to choose slice boundaries. Only oversized groups are split.

        ``lookback`` is the number of preceding rows that :meth:`with_lookback` must provide.
        """
        spark = rows.sparkSession
        row_count = rows.count()
        base_plan = cls(tuple(keys), tuple(order_by), row_count)
        target_slices = min(
            MAX_SLICES, task_count(spark, row_count) * (_SLICES_PER_TASK if keys else 1)
        )
        rows_per_slice = max(
            min_slice_rows(spark), -(-row_count // target_slices), lookback, 1
        )
        if row_count <= rows_per_slice:
            return base_plan
        step = min(
            rows_per_slice,
            max(_SAMPLES_PER_SLICE, _MIN_SAMPLE // target_slices, lookback),
        )
        sample_df = rows.select(*keys, *order_by).sample(step / rows_per_slice, seed=0)
        return base_plan._cut_every(step, sample_df, lookback)

    def _cut_every(self, step: int, sample_df: DataFrame, lookback: int) -> "Slices":
        """Split at every ``step``-th sampled row whose previous ``step`` samples share its group.

        Each boundary's overlap starts ``lookback`` sampled rows earlier (stored in ``lead_ins``),
        so it covers at least that many input rows. A single task sorts the sample, which has at
        most about two million rows.
        """
        candidate_indices = f"sequence(0, size(ranked), {step})"
        is_boundary = " AND ".join(
            [
                f"at BETWEEN {step} AND size(ranked) - {(step + 1) // 2}",
                *(
                    f"get(ranked, at).`{k}` <=> get(ranked, at - {step}).`{k}`"
                    for k in self.keys
                ),
            ]
        )
        boundary_count, boundaries_json, overlap_starts_json = (
            sample_df.selectExpr("sort_array(collect_list(struct(*))) AS ranked")
            .selectExpr(
                "ranked", f"filter({candidate_indices}, at -> {is_boundary}) AS places"
            )
            .select(
                size("places"),
                to_json_text(expr("transform(places, at -> ranked[at])")),
                to_json_text(expr(f"transform(places, at -> ranked[at - {lookback}])")),
            )
            .first()
        )
        positions_type = ArrayType(sample_df.schema)
        return replace(
            self,
            cut_count=boundary_count,
            cuts=json_literal(boundaries_json, positions_type),
            lead_ins=json_literal(overlap_starts_json, positions_type),
        )

    def _position(self, **overrides: Column) -> Column:
        names = self.keys + self.order
        return struct(*(overrides.get(name, col(name)).alias(name) for name in names))

    def _same_group(self, left: Column, right: Column) -> Column:
        conditions = (left[key].eqNullSafe(right[key]) for key in self.keys)
        return reduce(and_, conditions, left.isNotNull() & right.isNotNull())

    def label(
        self, rows: DataFrame, name: str = SLICE, /, **overrides: Column
    ) -> DataFrame:
        """Add each row's slice ID, which is the number of boundaries at or before the row.

        ``overrides`` replace sort columns to look up the slice of a different position. The binary
        search is unrolled so that it runs in generated code.
        """
        if not self.cut_count:
            return rows.withColumn(name, lit(0))
        search_cols = {
            "_cuts": self.cuts,
            "_position": self._position(**overrides),
            "_found": lit(0),
        }
        rows = rows.withColumns(search_cols)
        for step in (2**bit for bit in reversed(range(self.cut_count.bit_length()))):
            next_index = (
                f"_found + if(get(_cuts, _found + {step - 1}) <= _position, {step}, 0)"
            )
            rows = rows.withColumn("_found", expr(next_index))
        # A filter or join on the slice ID would inline these steps, each doubling the expression
        # size. Passing the result through a generator stops the optimiser from inlining them.
        return rows.withColumn(name, expr("explode(array(_found))")).drop(*search_cols)

    def holds(self, **overrides: Column) -> Column:
        """Return whether a labelled row stays in the same slice with ``overrides`` applied."""
        if not self.cut_count:
            return lit(True)
        (start, end), position = self._ends(), self._position(**overrides)
        return ~coalesce((position < start) | (position >= end), lit(False))

    def _ends(self) -> tuple[Column, Column]:
        return get(self.cuts, col(SLICE) - 1), get(self.cuts, SLICE)

    def in_cut_group(self) -> Column:
        """Return whether a labelled row's group is split. A slice has at most two split groups."""
        if not self.cut_count:
            return lit(False)
        if not self.keys:
            return lit(True)
        (start, end), position = self._ends(), self._position()
        return self._same_group(start, position) | self._same_group(end, position)

    def continuations(self, spark: SparkSession) -> DataFrame:
        """Return one row per boundary, with its group keys and the ID of the slice it starts."""
        boundaries_df = spark.range(1, numPartitions=1).select(
            posexplode(self.cuts).alias("at", "cut")
        )
        return boundaries_df.select(
            *(f"cut.{key}" for key in self.keys), (col("at") + 1).alias(SLICE)
        )

    def gather(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition so that each slice of a group is in one task, ready for :attr:`window`.

        Columns derived after this call are not shuffled. The number of tasks scales with the
        planned row count.
        """
        if not self.cut_count:
            # The optimiser drops a constant slice ID from window keys, but not repartition keys.
            return self._shuffle(labelled_df, *self.keys) if self.keys else labelled_df
        if not self.keys:
            # One task per slice balances the load and leaves the result globally sorted.
            return labelled_df.repartitionById(self.cut_count + 1, SLICE)
        return self._shuffle(labelled_df, *self.keys, SLICE)

    def _shuffle(self, rows: DataFrame, *keys: str) -> DataFrame:
        if is_large(rows.sparkSession, self.row_count):
            return repartition_if_large(rows, self.row_count, *keys)
        return rows.repartition(*keys)

    def with_lookback(self, rows: DataFrame) -> DataFrame:
        """Label and repartition the planned rows, copying each slice's last rows into the next.

        The copies are flagged with ``IS_OVERLAP``. Drop them once the window has been computed.
        """
        labelled_df = self.label(rows)
        if not self.cut_count:
            return self.gather(labelled_df).withColumn(IS_OVERLAP, lit(False))
        in_overlap = get(self.lead_ins, SLICE) <= self._position()
        overlap_flags = when(in_overlap, lit([False, True])).otherwise(lit([False]))
        exploded_df = labelled_df.withColumn(IS_OVERLAP, explode(overlap_flags))
        return self.gather(
            exploded_df.withColumn(SLICE, col(SLICE) + col(IS_OVERLAP).cast("int"))
        )

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)
