"""Pagination of transactions ordered by id, with support for large offsets."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asinh,
    col,
    count,
    floor,
    get,
    least,
    lit,
    when,
)

from stakewatch.functions.columns import any_of, integer_divide
from stakewatch.functions.literals import typed_literal
from stakewatch.partitioning.running import add_row_numbers
from stakewatch.rules import PAGE_SIZE
from stakewatch.session import min_slice_rows

# Limit the bucket counts collected per pass: 11,400 across all ids, and 1024 per oversized range.
_BUCKETS_PER_MAGNITUDE = 128
_BUCKETS_PER_EXTENT = 1024

_MAX_SORTED_ROWS = 5000


def _max_sorted_rows(rows: DataFrame) -> int:
    return min(_MAX_SORTED_ROWS, min_slice_rows(rows.sparkSession))


def _require_positive(name: str, number: int) -> None:
    if number < 1:
        raise ValueError(f"The {name} must be at least 1: {number}")


def _page_number(row_number: Column, page_size: int) -> Column:
    _require_positive("page size", page_size)
    return integer_divide(row_number + (page_size - 1), page_size)


def _row_range(page: Column, total_rows: Column, page_size: int) -> dict[str, Column]:
    return {
        "start_idx": (page - 1) * page_size + 1,
        "end_idx": least(page * page_size, total_rows),
    }


class _IdRange(NamedTuple):
    """An inclusive id range (extent), with cumulative row counts before it and through its end."""

    first_id: int
    last_id: int
    rows_before: int
    rows_through: int

    @property
    def rows(self) -> int:
        return self.rows_through - self.rows_before

    def meets(self, page: int, page_size: int) -> bool:
        return (
            self.rows_before < page * page_size
            and (page - 1) * page_size < self.rows_through
        )


def _merge_adjacent_ranges(
    extents: Iterable[_IdRange], max_rows: int
) -> list[_IdRange]:
    """Merge adjacent id ranges as long as their combined size does not exceed ``max_rows``."""
    merged: list[_IdRange] = []
    for extent in sorted(extents):
        is_adjacent = merged and merged[-1].rows_through == extent.rows_before
        if is_adjacent and merged[-1].rows + extent.rows <= max_rows:
            previous = merged.pop()
            extent = extent._replace(
                first_id=previous.first_id, rows_before=previous.rows_before
            )
        merged.append(extent)
    return merged


def _within(rows: DataFrame, extents: Sequence[_IdRange]) -> DataFrame:
    """Filter to the id ranges using predicate pushdown, and tag each row with its ``extent``."""
    predicates = [
        col("id").between(extent.first_id, extent.last_id) for extent in extents
    ]
    extent_idx = array_position(array(*predicates, lit(False)), True).cast("int") - 1
    fields = ", ".join(f"{name} long" for name in _IdRange._fields)
    lookup = typed_literal(
        [extent._asdict() for extent in extents], f"array<struct<{fields}>>"
    )
    return rows.filter(any_of(predicates)).withColumn("extent", get(lookup, extent_idx))


def _compute_id_ranges(
    rows: DataFrame, rows_before: Column, bucket: Column
) -> list[_IdRange]:
    """Return one id range per ``bucket``, with row counts offset by the parent's ``rows_before``."""
    bucket_stats = rows.groupBy(
        rows_before.alias("rows_before"), bucket.alias("bucket")
    ).agg(F.min("id"), F.max("id"), count("*"))
    extents, running_count = [], 0
    for offset, _, min_id, max_id, row_count in sorted(bucket_stats.collect()):
        running_count = max(running_count, offset) + row_count
        extents.append(
            _IdRange(min_id, max_id, running_count - row_count, running_count)
        )
    return extents


class Pager:
    """Fetches arbitrary pages of a table snapshot, reading only the id ranges that contain them.

    An offset would make a single task hold every row before the page. Instead, the pager counts ids
    in log-scale buckets, then recursively splits the ranges that overlap a requested page until
    they contain a few thousand rows. Only those ranges are sorted, regardless of table size.
    """

    def __init__(self, transactions: DataFrame, page_size: int = PAGE_SIZE):
        _require_positive("page size", page_size)
        self.page_size = page_size
        self._transactions = transactions
        self._max_rows = _max_sorted_rows(transactions)
        log_bucket = floor(asinh("id") * _BUCKETS_PER_MAGNITUDE)
        self._extents = _compute_id_ranges(transactions, lit(0), log_bucket)
        self.total_rows = sum(extent.rows for extent in self._extents)

    @property
    def total_pages(self) -> int:
        return -(-self.total_rows // self.page_size)

    def _narrowed(self, extents: list[_IdRange], pages: list[int]) -> list[_IdRange]:
        matching = [
            e for e in extents if any(e.meets(page, self.page_size) for page in pages)
        ]
        oversized = [
            e for e in matching if e.rows > self._max_rows and e.first_id < e.last_id
        ]
        if not oversized:
            return matching
        extent = col("extent")
        width = (
            integer_divide(extent.last_id - extent.first_id, _BUCKETS_PER_EXTENT) + 1
        )
        bucket = integer_divide(col("id") - extent.first_id, width)
        subranges = _compute_id_ranges(
            _within(self._transactions, oversized), extent.rows_before, bucket
        )
        return [e for e in matching if e not in oversized] + self._narrowed(
            subranges, pages
        )

    def fetch(self, pages: Iterable[int]) -> DataFrame:
        """Return the rows of ``pages`` with pagination metadata. Pages past the end are empty."""
        pages = sorted(set(pages))
        for page in pages:
            _require_positive("page", page)
        rows_before = col("extent.rows_before")
        row_idx = rows_before + F.row_number().over(
            Window.partitionBy(rows_before).orderBy("id")
        )
        total_rows = lit(self.total_rows).cast("long")
        extents = _merge_adjacent_ranges(
            self._narrowed(self._extents, pages), self._max_rows
        )
        return (
            _within(self._transactions, extents)
            .withColumn("row_idx", row_idx)
            .withColumn("page", _page_number(col("row_idx"), self.page_size))
            .select(*self._transactions.columns, "page", "row_idx")
            .filter(col("page").isin(pages))
            .withColumns(_row_range(col("page"), total_rows, self.page_size))
            .withColumn("total_rows", total_rows)
            .withColumn("total_pages", _page_number(total_rows, self.page_size))
        )


def page_rows(
    transactions: DataFrame, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page in id order, without metadata. Early pages need only one top-k scan."""
    _require_positive("page", page)
    _require_positive("page size", page_size)
    offset = (page - 1) * page_size
    if offset <= _max_sorted_rows(transactions):
        return transactions.orderBy("id").offset(offset).limit(page_size)
    return (
        Pager(transactions, page_size)
        .fetch([page])
        .select(transactions.columns)
        .orderBy("id")
    )


def with_total_pages(row_counts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add ``total_pages``, computed from ``total_rows``."""
    return row_counts.withColumn(
        "total_pages", _page_number(col("total_rows"), page_size)
    )


def page_info(
    transactions: DataFrame, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one row with total rows, total pages and the page's row range (null past the end)."""
    _require_positive("page", page)
    page_number = lit(page).cast("long")
    exists = page_number <= col("total_pages")
    row_range = _row_range(page_number, col("total_rows"), page_size)
    totals = with_total_pages(
        transactions.agg(count("*").alias("total_rows")), page_size
    )
    return totals.withColumns(
        {name: when(exists, value) for name, value in row_range.items()}
    )


def page_index(transactions: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each page's row range and id range, so that pages can be read with an id filter."""
    return (
        add_row_numbers(transactions.select("id"), ["id"], "row_idx")
        .groupBy(_page_number(col("row_idx"), page_size).alias("page"))
        .agg(
            F.min("row_idx").alias("start_idx"),
            F.max("row_idx").alias("end_idx"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
