"""Daily returns and per-symbol time series metrics."""

from __future__ import annotations

import math
from datetime import date

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    lead,
    row_number,
    stddev_samp,
    when,
)

from quotelake.models.calendar import number_trading_days

TRADING_DAYS_PER_YEAR = 252
VARIANCE_DECAY = 0.94


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending date."""
    return Window.partitionBy("symbol").orderBy("price_date")


def trailing_window(num_rows: int) -> WindowSpec:
    """Return a per-symbol trailing window of ``num_rows`` rows, including the current row."""
    return symbol_date_window().rowsBetween(1 - num_rows, 0)


def get_valid_closes(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return staged bars with a non-null symbol and a positive close on a trading day, adding calendar columns."""
    return prices.where("symbol is not null and close_price > 0").join(
        number_trading_days(trading_days), "price_date"
    )


def lag_trading_day(column: str) -> Column:
    """Lag a :func:`get_valid_closes` column by one trading day; null if the symbol has no row on that day."""
    is_adjacent = lag("price_date").over(symbol_date_window()) == col("previous_day")
    return when(is_adjacent, lag(column).over(symbol_date_window()))


def with_returns(closes: DataFrame) -> DataFrame:
    """Add ``prev_close``, ``daily_return`` and ``log_return``. Returns span holidays but not missing trading days."""
    price_ratio = "double(close_price) / double(prev_close)"
    return closes.withColumn("prev_close", lag_trading_day("close_price")).withColumns(
        {
            "daily_return": F.expr(f"{price_ratio} - 1"),
            "log_return": F.expr(f"ln({price_ratio})"),
        }
    )


def daily_returns(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Compute close-to-close returns per symbol and trading day, not adjusted for splits."""
    returns = with_returns(get_valid_closes(prices, trading_days))
    return returns.select(
        "symbol",
        "price_date",
        "close_price",
        "volume",
        "prev_close",
        "daily_return",
        "log_return",
    )


def get_returns_for_year(
    year: int, prices: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Compute non-null returns for ``year``, with calendar columns. Filters by date before the first shuffle."""
    prev_year_end = (
        trading_days.where(f"year(trade_date) < {year}")
        .agg(F.max("trade_date"))
        .first()[0]
    )
    prices_in_range = prices.where(
        col("price_date").between(prev_year_end or date(year, 1, 1), date(year, 12, 31))
    )
    returns = with_returns(get_valid_closes(prices_in_range, trading_days))
    return returns.where(f"year(price_date) = {year} and log_return is not null")


def compute_rolling_indicators(returns: DataFrame) -> DataFrame:
    """Compute the 20- and 50-row moving averages, the 252-row high and the 20-row annualised volatility."""
    indicators = returns.withColumn("close", F.expr("double(close_price)")).withColumns(
        {
            "rows": row_number().over(symbol_date_window()),
            "sma_20": avg("close").over(trailing_window(20)),
            "sma_50": avg("close").over(trailing_window(50)),
            "returns_20": count("log_return").over(trailing_window(20)),
            "deviation_20": stddev_samp("log_return").over(trailing_window(20)),
            "high_252": col("close_price"),
        }
    )
    # Spark rescans a sliding frame for every row. Building the rolling max in stages (6, 36, then 252 rows) reads
    # 19 values per row instead of 252.
    window_size = 1
    for factor in (6, 6, 7):
        lagged_highs = (
            lag("high_252", window_size * step).over(symbol_date_window())
            for step in range(1, factor)
        )
        indicators = indicators.withColumn(
            "high_252", greatest("high_252", *lagged_highs)
        )
        window_size *= factor
    return indicators.selectExpr(
        "symbol",
        "price_date",
        "if(rows >= 20, sma_20, null) as sma_20",
        "if(rows >= 50, sma_50, null) as sma_50",
        "high_252",
        f"if(returns_20 >= 15, deviation_20 * sqrt({TRADING_DAYS_PER_YEAR}), null) as volatility_20",
    )


def compute_exponential_averages(returns: DataFrame) -> DataFrame:
    """Compute the 12- and 26-row exponential moving averages of the close, and EWMA volatility.

    Window functions cannot express a recurrence, so each symbol's series is processed once in pandas.
    """
    annual_factor = math.sqrt(TRADING_DAYS_PER_YEAR)
    variance_alpha = 1 - VARIANCE_DECAY

    def compute_symbol_ewma(series: pa.Table) -> pa.Table:
        series = series.sort_by("price_date")
        close, log_return = (
            pd.Series(series[name].to_numpy()) for name in ("close", "log_return")
        )
        variance = (
            (log_return**2)
            .ewm(alpha=variance_alpha, adjust=False, ignore_na=True)
            .mean()
        )
        return pa.table(
            {
                "symbol": series["symbol"],
                "price_date": series["price_date"],
                "ema_12": close.ewm(span=12, adjust=False).mean().to_numpy(),
                "ema_26": close.ewm(span=26, adjust=False).mean().to_numpy(),
                "ewma_volatility": pa.array(
                    variance.to_numpy() ** 0.5 * annual_factor, from_pandas=True
                ),
            }
        )

    schema = "symbol string, price_date date, ema_12 double, ema_26 double, ewma_volatility double"
    series = returns.selectExpr(
        "symbol", "price_date", "double(close_price) as close", "log_return"
    )
    return series.groupBy("symbol").applyInArrow(compute_symbol_ewma, schema)


def forward_fill_closes(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Forward-fill closes for every trading day between each symbol's first and last valid close."""
    days_to_next = lead("day_number").over(symbol_date_window()) - col("day_number")
    exploded = (
        get_valid_closes(prices, trading_days)
        .withColumn("days_to_next", days_to_next)
        .withColumn(
            "days_stale", F.expr("explode(sequence(0, coalesce(days_to_next, 1) - 1))")
        )
        .withColumns(
            {
                "observed_on": col("price_date"),
                "day_number": F.expr("day_number + days_stale"),
            }
        )
        .drop("price_date")
    )
    filled = exploded.join(number_trading_days(trading_days), "day_number")
    return filled.select(
        "symbol", "price_date", "close_price", "observed_on", "days_stale"
    )


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    cumulative_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    drawdowns = (
        closes.withColumn("peak", F.max("close_price").over(preceding_window))
        .withColumn(
            "peak_date",
            F.max(F.expr("if(close_price <= peak, null, price_date)")).over(
                cumulative_window
            ),
        )
        .withColumn("peak", greatest("peak", "close_price"))
        .withColumn("drawdown", F.expr("1 - double(close_price) / double(peak)"))
    )
    drawdown_struct = F.expr(
        "struct(-round(drawdown, 9) as depth, price_date, drawdown, peak, peak_date)"
    )
    has_recovered = "price_date > worst.price_date and close_price >= worst.peak"
    date_exprs = {
        "peak_date": "max(worst.peak_date)",
        "trough_date": "max(worst.price_date)",
        "recovery_date": f"min(price_date) filter (where {has_recovered})",
    }
    return (
        drawdowns.withColumn(
            "worst", F.min(drawdown_struct).over(Window.partitionBy("symbol"))
        )
        .groupBy("symbol")
        .agg(
            F.expr("max(worst.drawdown) as max_drawdown"),
            *(
                F.expr(f"if(any(close_price < peak), {expr}, null) as {name}")
                for name, expr in date_exprs.items()
            ),
        )
    )
