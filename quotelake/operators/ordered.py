"""Skew-resistant ``lag`` and running sums.

A window function sends all rows of a group to one task. These operators split each group into consecutive slices,
process the slices in parallel, and combine only one or two rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from quotelake.sources.scratch import materialize


def hour_slice(time_col: str) -> Column:
    """Return the hourly slice index of a date or timestamp column."""
    return expr(f"unix_date(cast(`{time_col}` as date)) * 24 + hour(`{time_col}`)")


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row in time, or null for its first row.

    Rows must be unique per key and timestamp.
    """
    values = struct(*columns)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    sliced = df.withColumn("_slice", hour_slice(time_col)).withColumns(
        {
            "previous": lag(values).over(slice_window),
            "_next": lead(time_col).over(slice_window),
        }
    )
    # Move the first and last row of each slice to the key's null slice, so lag works across slice boundaries.
    regrouped = sliced.withColumn(
        "_slice", expr("if(previous is null or _next is null, null, _slice)")
    )
    return regrouped.withColumn(
        "previous", coalesce("previous", lag(values).over(slice_window))
    ).drop("_slice", "_next")


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of the integer ``amount``, and ``group_total``.

    With an amount of 1 the running total is a row number. ``order_by`` must be unique within each group. The slices
    are range partitions, so they are balanced regardless of the value distribution. They are materialized because
    the range boundaries are sampled and must not change between the two passes.
    """
    range_partitioned = df.withColumn(
        "_amount", amount.cast("bigint")
    ).repartitionByRange(*group_cols, *order_by)
    sliced = materialize(range_partitioned.withColumn("_slice", spark_partition_id()))
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(F.sum("_amount").alias("_amount"))
        .withColumns(
            {
                "_amount": F.sum("_amount").over(preceding_window),
                "group_total": F.sum("_amount").over(group_window),
            }
        )
    )
    # Prepend an offset row to each slice, holding the sum of all preceding slices.
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.withColumn("_is_row", lit(True))
        .unionByName(
            slice_offsets.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {
                "running_total": F.sum("_amount").over(running_window),
                "group_total": F.max("group_total").over(running_window),
            }
        )
        .filter("_is_row")
        .select(*df.columns, "running_total", "group_total")
    )
