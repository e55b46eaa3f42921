"""Market-relative metrics: beta and cross-sectional momentum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, trunc, year

from quotelake.models.prices import get_latest_bars
from quotelake.models.screening import accepted
from quotelake.operators.ordered import with_running_total
from quotelake.sources.scratch import materialize


def compute_market_beta(returns: DataFrame, min_days: int = 60) -> DataFrame:
    """Compute beta and R-squared per symbol and year by regressing log returns on the equal-weighted market return."""
    log_returns = materialize(
        returns.filter("log_return is not null").select(
            "symbol", "price_date", "log_return"
        )
    )
    market_returns = log_returns.groupBy("price_date").agg(
        avg("log_return").alias("market_return")
    )
    moments = (
        log_returns.join(market_returns, "price_date")
        .groupBy("symbol", year("price_date").alias("year"))
        .agg(
            expr("count(*) as days"),
            expr("covar_pop(log_return, market_return) as covariance"),
            expr(
                "if(min(market_return) < max(market_return), var_pop(market_return), 0) as market_variance"
            ),
            expr(
                "if(min(log_return) < max(log_return), var_pop(log_return), 0) as own_variance"
            ),
        )
    )
    return moments.filter(f"days >= {min_days}").selectExpr(
        "symbol",
        "year",
        "days",
        "try_divide(if(own_variance = 0, 0, covariance), market_variance) as beta",
        "try_divide(covariance * covariance, market_variance * own_variance) as r_squared",
    )


def compute_momentum_quintiles(
    bars: DataFrame, trading_days: DataFrame, lookback_months: int = 3
) -> DataFrame:
    """Rank symbols into monthly momentum quintiles and compute each quintile's mean one-month forward return.

    Takes screened bars rather than staged prices so that it can filter to month ends before the first shuffle.
    """
    month_ends = trading_days.groupBy(trunc("trade_date", "month")).agg(
        F.max("trade_date").alias("price_date")
    )
    closes = (
        get_latest_bars(accepted(bars).join(month_ends, "price_date", "semi"))
        .filter("symbol is not null and close_price > 0")
        .selectExpr(
            "symbol",
            "trunc(price_date, 'month') as month",
            "double(close_price) as close",
        )
    )
    month_window = Window.partitionBy("symbol").orderBy(
        expr("12 * year(month) + month(month)")
    )
    past_close, next_close = (
        F.max("close").over(month_window.rangeBetween(n, n))
        for n in (-lookback_months, 1)
    )
    candidates = closes.withColumns(
        {
            "momentum": F.round(col("close") / past_close - 1, 9),
            "forward_return": next_close / col("close") - 1,
        }
    ).filter("momentum is not null")
    return (
        with_running_total(candidates, ["month"], ["momentum", "symbol"], lit(1))
        .groupBy(
            "month",
            expr("int(5 * (running_total - 1) div group_total + 1) as quintile"),
        )
        .agg(
            count("*").alias("symbols"),
            count("forward_return").alias("held"),
            avg("forward_return").alias("forward_return"),
        )
    )
