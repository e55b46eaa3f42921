"""Select the latest, first or top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, row_number


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with the row number in ``position``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``n`` rows per input task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order, with the schema of ``df``. Null keys form one group."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key by ``time_col``, treating a null time as the oldest.

    Ties are resolved by the greatest ``tie_breakers``, with nulls lowest. The result is deterministic as long as
    the tie-breakers distinguish all differing rows.
    """
    return first_per_key(
        df, keys, [desc_nulls_last(column) for column in (time_col, *tie_breakers)]
    )
