"""Detect skewed keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from quotelake.sources.scratch import materialize

ROWS_PER_TASK = 250_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the keys with more than ``rows_per_task`` rows, with the number of tasks each needs in ``_pieces``.

    The result is materialized so Spark knows its size and can broadcast it if small, or split the skewed join if large.
    """
    hot_key_counts = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(f"_rows > {rows_per_task}")
    )
    return materialize(
        hot_key_counts.select(
            *keys, expr(f"ceil(_rows / {rows_per_task})").alias("_pieces")
        )
    )
