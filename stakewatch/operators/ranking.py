"""Top-k ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, row_number


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows in sort order, with ``list_rank`` and ``list_length`` columns.

    Each task keeps only its local top ``k``, so the window runs over at most ``k`` rows.
    """
    window = Window.orderBy(*order_by)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumns(
            {
                "list_rank": row_number().over(window),
                "list_length": count("*").over(full_frame),
            }
        )
    )
