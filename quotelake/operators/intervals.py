"""Merge overlapping or nearby time intervals (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def with_island_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Add ``island_start``: the start of the row's island, a run of the key's intervals with no gap above ``max_gap``.

    This uses one window partition per key. Callers bound its size by pre-aggregating to one interval per key and time
    bucket no wider than ``max_gap``. That is lossless, since such a bucket cannot contain a larger gap.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    merge_cutoff = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(max_gap)
    with_starts = intervals.withColumn(
        "island_start",
        when(col(start_col) <= merge_cutoff, None).otherwise(col(start_col)),
    )
    return with_starts.withColumn("island_start", F.max("island_start").over(window))
