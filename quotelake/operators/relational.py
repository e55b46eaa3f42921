"""DataFrame helpers shared by the other operators and the jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, struct, when
from pyspark.sql.types import DecimalType

# The maximum precision that Spark stores in a long, with a scale typical of monetary amounts.
_NARROW_DECIMAL = DecimalType(18, 4)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on shared column names using null-safe equality. The join keys appear once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " and ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A plain join would
    reuse the aggregation's shuffle and lose that optimization; the null-safe join introduces its own shuffle.
    """
    return join_null_safe(df, df.groupBy(*keys).agg(*aggregates), keys)


def shuffle_with_narrow_decimals(
    df: DataFrame, shuffle_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``shuffle_fn`` with wide decimals temporarily downcast to a third of their size.

    This is lossless: a row that needs more precision or scale also carries its original values through the shuffle.
    """
    decimal_types = {
        field.name: field.dataType
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    wide_types = {
        name: data_type
        for name, data_type in decimal_types.items()
        if data_type.precision > _NARROW_DECIMAL.precision
    }
    if not wide_types:
        return shuffle_fn(df)
    narrow_cols = {
        name: col(f"`{name}`").try_cast(_NARROW_DECIMAL) for name in wide_types
    }
    is_lossless = reduce(
        and_,
        (
            narrow_cols[name].try_cast(data_type).eqNullSafe(col(f"`{name}`"))
            for name, data_type in wide_types.items()
        ),
    )
    shuffled = shuffle_fn(
        df.withColumns(
            {
                **narrow_cols,
                "_exact": when(~is_lossless, struct(*map("`{}`".format, wide_types))),
            }
        )
    )
    restored_cols = {
        name: col(f"`{name}`").try_cast(data_type)
        for name, data_type in wide_types.items()
    }
    exact_cols = {
        name: coalesce(col("_exact")[name], value)
        for name, value in restored_cols.items()
    }
    return shuffled.withColumns(exact_cols).drop("_exact")


def prevent_filter_pushdown(columns: Mapping[str, Column]) -> Column:
    """Wrap columns for a ``select`` so that downstream filters do not re-evaluate them.

    Spark pushes a filter below a projection by inlining the projected expressions, which doubles the cost of
    parsing. It does not push such a filter below a generator, so the columns are emitted by a single-row generator.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def labels_where(conditions: Mapping[str, str]) -> Column:
    """Return an array of the labels whose SQL condition is true, in the given order."""
    labels = ", ".join(
        f"if({condition}, '{label}', null)" for label, condition in conditions.items()
    )
    return expr(f"array_compact(array({labels}))")
