"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    xxhash64,
)

from quotelake.functions.stamps import pull_time
from quotelake.sources.inputs import Bronze
from quotelake.sources.tables import Table

MONTHLY_SKETCHES = Table(
    "monthly_sketches",
    "table_name string, month string, row_count bigint, symbols binary, pulls binary",
)

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size has a normalised rank error below 0.15% at 99% confidence.
_KLL_SIZE = 2000
# With this many counters, the frequent-items sketch's count error is at most 0.1% of all rows, regardless of row order.
_MAX_ITEMS_TRACKED = 4096


def monthly_sketches(bronze: Bronze) -> DataFrame:
    """Compute exact row counts and HyperLogLog sketches of symbols and pulls per table and month (``yyyy-MM``)."""
    pulls = (
        bronze.stacked()
        .withColumn("pulled_at", pull_time())
        .filter("symbol is not null and pulled_at is not null")
    )
    return pulls.groupBy("table_name", expr("left(string(pulled_at), 7) as month")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("symbol"), _HLL_BITS).alias("symbols"),
        hll_sketch_agg(xxhash64("symbol", "pulled_at"), _HLL_BITS).alias("pulls"),
    )


def estimate_by_period(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge monthly sketches by table and ``period``, and return row counts and estimated distinct counts."""
    return (
        sketches.withColumn("period", period)
        .groupBy("table_name", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("symbols", "pulls")
            ),
        )
    )


def estimate_month_range(
    sketches: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Estimate distinct counts for an inclusive range of months without rescanning the bronze tables."""
    sketches_in_range = sketches.filter(col("month").between(first_month, last_month))
    return estimate_by_period(sketches_in_range, lit(f"{first_month}/{last_month}"))


def estimate_volume_quantiles(fact: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate p50, p90 and p99 of daily volume per sector and month.

    Each quantile is an observed volume, not an interpolated value.
    """
    volume_stats = (
        fact.filter("volume is not null")
        .groupBy("sector", trunc("price_date", "month").alias("month"))
        .agg(
            count("*").alias("bars"),
            F.min("volume").alias("min_volume"),
            expr(f"kll_sketch_agg_bigint(volume, {_KLL_SIZE}) as sketch"),
            F.max("volume").alias("max_volume"),
        )
    )
    quantiles = (
        f"kll_sketch_get_quantile_bigint(sketch, 0.{percent}D) as p{percent}"
        for percent in (50, 90, 99)
    )
    return volume_stats.selectExpr(
        "sector", "month", "bars", "min_volume", *quantiles, "max_volume"
    )


def find_heavy_hitter_symbols(bronze: Bronze) -> DataFrame:
    """Find all symbols with at least 1% of a bronze table's rows in one pass. Symbols below 0.5% are never returned."""
    top_k_by_table = (
        bronze.stacked()
        .filter("symbol is not null")
        .groupBy("table_name")
        .agg(
            expr(f"approx_top_k(symbol, 200, {_MAX_ITEMS_TRACKED}) as leaders"),
            count("*").alias("table_rows"),
        )
    )
    candidates = top_k_by_table.selectExpr(
        "table_name", "inline(leaders) as (symbol, estimated_rows)", "table_rows"
    )
    return candidates.filter("estimated_rows >= 0.0075 * table_rows")
