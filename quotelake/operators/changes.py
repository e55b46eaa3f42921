"""Diff two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, first, lit, struct, when

from quotelake.operators.relational import join_null_safe, shuffle_with_narrow_decimals


def compare_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str], series: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key in either snapshot, with an ``action``: inserted, deleted, updated or unchanged.

    Deleted rows contain their old values and all others their new ones; the ``previous`` struct always holds the old
    values. Comparisons are null-safe, including on keys.

    If keys are unique, ``series`` may name a subset of the key columns shared by a bounded number of rows, such as the
    symbol of daily bars. Those rows are shuffled to the same partition and compress better because they are similar.
    """
    values = struct(*(column for column in after.columns if column not in keys))
    if series:
        joined = _full_join_by_series(before, after, keys, values, series)
    else:
        joined = join_null_safe(
            before.select(*keys, values.alias("previous")),
            after.select(*keys, values.alias("_now")),
            keys,
            "full",
        )
    action = expr("""
        case when previous is null then 'inserted' when _now is null then 'deleted'
             when previous = _now then 'unchanged' else 'updated' end""")
    diff = joined.select(
        *keys,
        coalesce("_now", "previous").alias("_shown"),
        action.alias("action"),
        "previous",
    )
    return diff.select(
        *(name if name in keys else f"_shown.`{name}`" for name in after.columns),
        "action",
        "previous",
    )


def compute_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], series: Sequence[str] = ()
) -> DataFrame:
    """Return the inserted, deleted and updated rows that turn ``before`` into ``after``."""
    return (
        compare_rows(before, after, keys, series)
        .filter("action != 'unchanged'")
        .drop("previous")
    )


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the upserts and deletes from :func:`compute_changes` to ``df``."""
    unchanged = join_null_safe(df, changes.select(*keys), keys, "anti")
    return unchanged.unionByName(
        changes.filter("action != 'deleted'").select(*df.columns)
    )


def _full_join_by_series(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    values: Column,
    series: Sequence[str],
) -> DataFrame:
    """Full outer join on unique keys using an aggregation, which unlike a join can reuse a shuffle on a key subset."""
    old = before.select(*after.columns, lit(True).alias("_is_old"))
    combined = old.unionByName(after.withColumn("_is_old", lit(False)))
    sides = {
        "previous": when(col("_is_old"), values),
        "_now": when(~col("_is_old"), values),
    }
    shuffled = shuffle_with_narrow_decimals(
        combined, lambda df: df.repartition(*series)
    )
    return shuffled.groupBy(*keys).agg(
        *(first(side, ignorenulls=True).alias(name) for name, side in sides.items())
    )
