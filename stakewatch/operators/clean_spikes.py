"""Spike detection against a rolling baseline that excludes earlier spikes.

Each row's result depends on the previous results, so no window function can express this and the
rows are scanned sequentially in Arrow batches. Results match ordinary spike detection up to a
user's first ordinary spike. Users without one are therefore filtered out in the JVM, and the scan
skips ahead from one ordinary spike to the next.

A very active user is still split into slices that run in parallel, each estimating its initial
baseline from its overlap rows. The estimate is correct once it shares three accepted rows with a
full sequential scan, which is the usual case. Slices with a wrong estimate are rescanned with
updated start states until each matches the previous slice's end state, so the result is exact.
"""

import math
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lag, lead, lit

from stakewatch.functions.columns import all_not_null
from stakewatch.functions.money import (
    Number,
    as_fraction,
    to_cents,
    from_cents,
    mean_amount,
)
from stakewatch.operators.history import HISTORY_ORDER, USER
from stakewatch.partitioning.slices import IS_OVERLAP, SLICE, Slices
from stakewatch.rules import HISTORY_ROWS, SPIKE_FACTOR
from stakewatch.session import register_pickle_by_value
from stakewatch.sources.scratch import materialize

register_pickle_by_value(__name__)

# The latest accepted (non-spike) amounts in cents, oldest first.
AcceptedAmounts = tuple[int, ...]

# Initial baselines for a subset of slices, keyed by slice id.
StartStates = dict[int, AcceptedAmounts]

# A scan emits one row per spike, plus a state row (`link`) for each slice of a split user. A slice
# can hold the end of one split user, marked `continued`, and the start of the next.
_KEPT = ["id", "user_id", "cents", "transaction_date", SLICE]
_ADDED = {
    "total_cents": pa.int64(),
    "amount_count": pa.int64(),
    "continued": pa.bool_(),
    "link": pa.struct(
        {
            "start": pa.list_(pa.int64()),
            "end": pa.list_(pa.int64()),
            "lowest": pa.int64(),
        }
    ),
}
_WALK_SCHEMA = f"""
    id long, user_id long, cents long, transaction_date timestamp_ntz, {SLICE} int,
    total_cents long, amount_count long, continued boolean,
    link struct<start: array<long>, end: array<long>, lowest: long>
"""


class _SliceState(NamedTuple):
    """The start baseline, end baseline and minimum amount of a scan over one slice of a user."""

    start: AcceptedAmounts
    end: AcceptedAmounts
    lowest: float = math.inf


@dataclass(frozen=True)
class _SpikeScanner:
    """A ``mapInArrow`` callable that detects spikes. ``starts`` overrides estimated start states."""

    n: int
    factor: Fraction
    starts: StartStates = field(default_factory=dict)

    def judge(
        self, values: np.ndarray, is_candidate: np.ndarray, link: _SliceState
    ) -> tuple[list[tuple[int, int, int]], _SliceState]:
        """Return each spike's index, baseline total and baseline length, and the updated state.

        After ``n`` consecutive accepted rows, only a row marked in ``is_candidate`` can be the
        next spike.
        """
        numerator, denominator = self.factor.as_integer_ratio()
        stop_indices = [*np.flatnonzero(is_candidate).tolist(), len(values)]
        baseline = deque(link.end, self.n)
        spikes = []
        i = 0
        accepted_streak = 0
        while i < len(values):
            value, total = values.item(i), sum(baseline)
            if value * len(baseline) * denominator > total * numerator:
                spikes.append((i, total, len(baseline)))
                accepted_streak = 0
            else:
                baseline.append(value)
                accepted_streak += 1
            i += 1
            if accepted_streak >= self.n:
                i = stop_indices[bisect_left(stop_indices, i)]
                baseline.extend(values[i - self.n : i].tolist())
        return spikes, _SliceState(
            link.start, tuple(baseline), min(link.lowest, values.min().item())
        )

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, continued = _SliceState((), ()), False
        for batch in batches:
            values, is_candidate, slice_ids, opens, resumes, closes, is_overlap = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in (
                    "cents",
                    "suspect",
                    SLICE,
                    "opens",
                    "resumes",
                    "closes",
                    IS_OVERLAP,
                )
            )
            results = []
            boundaries = np.union1d([0, len(batch)], np.flatnonzero(opens | resumes))
            for first, end in pairwise(boundaries.tolist()):
                if opens[first]:
                    state, continued = _SliceState((), ()), False
                elif resumes[first]:
                    start_state = self.starts.get(slice_ids[first], state.end)
                    state, continued = _SliceState(start_state, start_state), True
                spikes, state = self.judge(
                    values[first:end], is_candidate[first:end], state
                )
                if not is_overlap[first]:
                    results += [
                        (first + i, *baseline, continued, None)
                        for i, *baseline in spikes
                    ]
                if closes[end - 1]:
                    results.append((end - 1, None, None, continued, state))
            if results:
                row_indices, *columns = zip(*results)
                added_columns = map(pa.array, columns, _ADDED.values())
                selected = batch.select(_KEPT).take(list(row_indices))
                yield pa.record_batch(
                    [*selected.columns, *added_columns], [*_KEPT, *_ADDED]
                )


def _steered(sliced: DataFrame, slices: Slices, walk: _SpikeScanner) -> DataFrame:
    """Add the scanner's control flags and filter to the rows that need scanning."""
    trailing_window = slices.window.rowsBetween(-walk.n, -1)
    full_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A one-cent tolerance covers floating-point error; the scan itself is exact.
    is_candidate = col("cents") + 1 > avg("cents").over(trailing_window) * float(
        walk.factor
    )
    prev_is_overlap = lag(IS_OVERLAP).over(slices.window)
    flagged = sliced.withColumns(
        {
            "suspect": coalesce(is_candidate, lit(False)),
            "opens": prev_is_overlap.isNull(),
            "resumes": prev_is_overlap.eqNullSafe(True) & ~col(IS_OVERLAP),
            "closes": lead(IS_OVERLAP).over(slices.window).isNull()
            & slices.in_cut_group(),
        }
    )
    needs_scan = F.max("suspect").over(full_window) | slices.in_cut_group()
    return flagged.withColumn("needed", needs_scan).filter("needed")


def _scan_slices(sliced: DataFrame, slices: Slices, walk: _SpikeScanner) -> DataFrame:
    ordered = _steered(sliced, slices, walk).sortWithinPartitions(
        *USER, SLICE, *HISTORY_ORDER
    )
    return ordered.mapInArrow(walk, _WALK_SCHEMA)


class _ScanHistory:
    """The states from all scans of split users' slices, with at most two parts per slice."""

    def __init__(self, factor: Fraction):
        self._factor = factor
        self._walks: dict[tuple[int, bool], dict[AcceptedAmounts, _SliceState]] = {}

    def learn(self, scanned: DataFrame) -> None:
        rows = (
            scanned.filter(all_not_null("link"))
            .select(SLICE, "continued", "link.*")
            .collect()
        )
        for slice_id, continued, start, end, min_cents in rows:
            state = _SliceState(tuple(start), tuple(end), min_cents)
            self._walks.setdefault((slice_id, not continued), {})[state.start] = state

    def follow(self) -> tuple[StartStates, StartStates, StartStates]:
        """Return the start states that differ from the initial estimates, and two sets to try next.

        After a user's first state mismatch, a slice may start from the previous slice's latest end
        state or, if the baseline has stopped changing, from the start state at the mismatch.
        """
        corrected_starts = {}
        propagated_starts = {}
        steady_starts = {}
        prev_end, mismatch_start = (), None
        for (slice_id, is_first_slice), scans in sorted(self._walks.items()):
            initial = next(iter(scans.values()))
            latest = next(reversed(scans.values()))
            if is_first_slice:
                prev_end, mismatch_start = initial.end, None
                continue
            if prev_end != initial.start:
                corrected_starts[slice_id] = prev_end
            if mismatch_start not in (None, prev_end, *scans):
                steady_starts[slice_id] = mismatch_start
            if prev_end in scans:
                prev_end = scans[prev_end].end
            elif initial.lowest * len(prev_end) <= self._factor * sum(prev_end):
                # Otherwise every row is a spike, and the baseline passes through unchanged.
                propagated_starts[slice_id], mismatch_start, prev_end = (
                    prev_end,
                    mismatch_start or prev_end,
                    latest.end,
                )
        return corrected_starts, propagated_starts, steady_starts


def _rescan_until_consistent(
    scanned: DataFrame, sliced: DataFrame, slices: Slices, walk: _SpikeScanner
) -> DataFrame:
    """Rescan slices until each starts from the previous end state, and replace stale results."""
    history = _ScanHistory(walk.factor)
    history.learn(scanned)
    corrected_starts, propagated_starts, steady_starts = history.follow()
    if not corrected_starts:
        return scanned
    split_users = materialize(sliced.filter(slices.in_cut_group()))

    def rescan(starts: StartStates) -> DataFrame:
        selected = split_users.filter(col(SLICE).isin(list(starts)))
        return _scan_slices(selected, slices, replace(walk, starts=starts)).filter(
            "continued"
        )

    # Each pass resolves at least the first state mismatch of every user.
    while propagated_starts:
        history.learn(rescan(steady_starts).union(rescan(propagated_starts)))
        corrected_starts, propagated_starts, steady_starts = history.follow()
    is_stale = col("continued") & col(SLICE).isin(list(corrected_starts))
    return scanned.filter(~is_stale).union(rescan(corrected_starts))


def clean_baseline_spikes(
    transactions: DataFrame, n: int = HISTORY_ROWS, factor: Number = SPIKE_FACTOR
) -> DataFrame:
    """Return stakes above ``factor`` times the mean of the user's last ``n`` non-spike stakes.

    Excluding spikes from the baseline stops one large fraudulent stake from masking later ones.
    Only positive amounts are considered.
    """
    stakes = transactions.filter(col("amount") > 0).select(
        "id", "user_id", to_cents().alias("cents"), "transaction_date"
    )
    slices = Slices.plan(stakes, USER, HISTORY_ORDER, n)
    sliced = slices.with_lookback(stakes)
    scanner = _SpikeScanner(n, as_fraction(factor))
    scanned = _scan_slices(sliced, slices, scanner)
    if slices.cut_count:
        scanned = _rescan_until_consistent(
            materialize(scanned), sliced, slices, scanner
        )
    return scanned.filter(col("link").isNull()).select(
        "id",
        "user_id",
        from_cents(col("cents")).alias("amount"),
        "transaction_date",
        mean_amount(col("total_cents"), col("amount_count")).alias("baseline"),
    )
