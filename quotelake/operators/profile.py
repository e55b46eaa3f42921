"""Column statistics for any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import NumericType

from quotelake.functions.casts import DECIMAL


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and numeric range, even for an empty table.

    The table is scanned once and values are partially aggregated before the shuffle. They are unpivoted into one
    column per data type, so nothing has to be cast to string.
    """
    fields = df.schema.fields
    value_cols = {
        data_type: f"value_{n}"
        for n, data_type in enumerate(dict.fromkeys(field.dataType for field in fields))
    }
    stack_args = ", ".join(
        f"{position}, "
        + ", ".join(
            f"`{field.name}`" if field.dataType == data_type else "null"
            for data_type in value_cols
        )
        for position, field in enumerate(fields)
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(fields)}, {stack_args}) as (position, {', '.join(value_cols.values())})"
        )
        .groupBy("position", *value_cols.values())
        .agg(count("*").alias("cells"))
    )
    is_null = " and ".join(f"{name} is null" for name in value_cols.values())
    numeric_casts = [
        f"try_cast({name} as {DECIMAL})"
        for data_type, name in value_cols.items()
        if isinstance(data_type, NumericType)
    ]
    numeric_value = (
        f"coalesce({', '.join([*numeric_casts, f'cast(null as {DECIMAL})'])})"
    )
    zero_counts = df.sparkSession.range(0, len(fields), 1, 1).selectExpr(
        "int(id) as position", "0L as cells"
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(lit(df.columns)[col("position")].alias("column_name"))
        .agg(
            F.sum("cells").alias("row_count"),
            expr(f"sum(if({is_null}, cells, 0))").alias("null_count"),
            expr(f"count_if(not ({is_null}))").alias("distinct_count"),
            expr(f"min({numeric_value})").alias("min_number"),
            expr(f"max({numeric_value})").alias("max_number"),
        )
    )
