"""Trading activity and returns by point-in-time sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, product

from quotelake.analytics.returns import lag_trading_day, with_returns
from quotelake.models.fact import with_company
from quotelake.operators.latest import top_n_per_key

_MONTH_EXPR = "trunc(price_date, 'month') as month"
_TRADED_VALUE_EXPR = "double(close_price) * volume"
_VOLUME_SUM_EXPR = "sum(cast(volume as decimal(38,0))) as volume"


def resample_to_monthly_bars(fact: DataFrame) -> DataFrame:
    """Resample the fact table to monthly OHLCV bars, with sector and market cap as of each month's last daily bar."""
    return (
        fact.filter("symbol is not null and close_price > 0")
        .groupBy("symbol", expr(_MONTH_EXPR))
        .agg(
            expr("count(*) as bars"),
            expr(
                "min_by(open_price, if(open_price is null, null, price_date)) as open_price"
            ),
            expr("max(high_price) as high_price"),
            expr("min(low_price) as low_price"),
            expr("max_by(close_price, price_date) as close_price"),
            expr(_VOLUME_SUM_EXPR),
            expr("max(price_date) as last_date"),
            expr("max_by(sector, price_date) as sector"),
            expr("max_by(market_cap, price_date) as market_cap"),
        )
    )


def compute_cap_weighted_index(
    closes: DataFrame, dimension: DataFrame, base_level: float = 100
) -> DataFrame:
    """Compute a daily cap-weighted index per sector, using constituents and weights as of the previous trading day."""
    constituents = (
        with_returns(with_company(closes, dimension, ["sector", "market_cap"]))
        .withColumns(
            {
                "sector": lag_trading_day("sector"),
                "weight": lag_trading_day("market_cap"),
            }
        )
        .filter("sector is not null and weight > 0")
    )
    sector_returns = constituents.groupBy("sector", "price_date").agg(
        expr("count(*) as members"),
        expr("sum(cast(weight as decimal(38,0))) as total_market_cap"),
        expr("sum(weight * daily_return) / sum(double(weight)) as sector_return"),
    )
    window = Window.partitionBy("sector").orderBy("price_date")
    return sector_returns.withColumn(
        "index_level", base_level * product(expr("1 + sector_return")).over(window)
    )


def find_top_movers(
    closes: DataFrame, dimension: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` gainers and losers per sector and day, breaking ties by ascending symbol."""
    returns = (
        with_returns(with_company(closes, dimension, ["sector", "company_name"]))
        .filter("sector is not null and daily_return != 0")
        .withColumn("side", expr("if(daily_return > 0, 'gainer', 'loser')"))
    )
    keys = ["sector", "price_date", "side"]
    ranked = top_n_per_key(
        returns, keys, [expr("abs(round(daily_return, 9))").desc(), "symbol"], top_n
    )
    return ranked.select(*keys, "position", "symbol", "company_name", "daily_return")


def compute_traded_value_rollup(fact: DataFrame) -> DataFrame:
    """Roll up trading activity by exchange, sector and month. ``level`` identifies subtotal and grand total rows.

    Bars are pre-aggregated per symbol with a map-side combine, so the rollup expands monthly rather than daily rows.
    """
    per_symbol = (
        fact.filter("close_price > 0 and volume >= 0")
        .groupBy("symbol", "exchange", "sector", expr(_MONTH_EXPR))
        .agg(
            expr("count(*) as bars"),
            expr(_VOLUME_SUM_EXPR),
            expr(f"sum({_TRADED_VALUE_EXPR}) as traded_value"),
        )
    )
    totals = per_symbol.rollup("exchange", "sector", "month").agg(
        expr(
            "array('month', 'sector', 'exchange', 'total')[bit_count(grouping_id())] as level"
        ),
        F.sum("bars").alias("bars"),
        count_distinct("symbol").alias("symbols"),
        F.sum("volume").alias("volume"),
        F.sum("traded_value").alias("traded_value"),
    )
    return totals.select(
        "level",
        "exchange",
        "sector",
        "month",
        "bars",
        "symbols",
        "volume",
        "traded_value",
    )


def compute_lookahead_bias(fact: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate monthly trading activity by point-in-time sector and current sector to measure look-ahead bias."""
    per_symbol = (
        fact.filter("company_info_valid_from is not null")
        .groupBy("symbol", expr(_MONTH_EXPR), col("sector").alias("sector_then"))
        .agg(
            expr("count(*) as bars"),
            expr(
                f"sum(if(close_price > 0 and volume > 0, {_TRADED_VALUE_EXPR}, 0)) as traded_value"
            ),
        )
    )
    return (
        per_symbol.join(
            profiles.selectExpr("ticker as symbol", "sector as sector_now"),
            "symbol",
            "left",
        )
        .withColumn("is_reclassified", expr("sector_then is distinct from sector_now"))
        .groupBy("month", "sector_then", "sector_now", "is_reclassified")
        .agg(
            F.sum("bars").alias("bars"),
            count("*").alias("symbols"),
            F.sum("traded_value").alias("traded_value"),
        )
    )
