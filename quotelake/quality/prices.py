"""Price data quality audits that cannot be expressed as single-column checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lag

from quotelake.functions.stamps import seconds_between
from quotelake.models.calendar import number_trading_days
from quotelake.models.companies import get_symbol_ticker_pairs
from quotelake.models.prices import BAR_VALUE_COLUMNS, PRICE_COLUMNS
from quotelake.models.screening import accepted
from quotelake.operators.latest import latest_per_key
from quotelake.operators.ordered import with_running_total
from quotelake.operators.point_in_time import EPOCH
from quotelake.operators.relational import labels_where
from quotelake.sources.scratch import materialize

BAR_RULES = {
    "missing_value": " or ".join(f"{column} is null" for column in BAR_VALUE_COLUMNS),
    "nonpositive_price": f"least({', '.join(PRICE_COLUMNS)}) <= 0",
    "high_below_low": "high_price < low_price",
    "outside_range": (
        "low_price <= high_price"
        " and (least(open_price, close_price) < low_price or greatest(open_price, close_price) > high_price)"
    ),
    "negative_volume": "volume < 0",
    "not_trading_day": "is_trading_day is null",
}


def find_rule_violations(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return one row per staged bar and violated rule in ``BAR_RULES``."""
    calendar = trading_days.selectExpr(
        "trade_date as price_date", "true as is_trading_day"
    )
    violates_any_rule = " or ".join(f"({rule})" for rule in BAR_RULES.values())
    invalid_bars = prices.join(calendar, "price_date", "left").filter(violates_any_rule)
    return invalid_bars.select(
        "symbol",
        "price_date",
        explode(labels_where(BAR_RULES)).alias("rule"),
        *BAR_VALUE_COLUMNS,
    )


def find_history_gaps(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each symbol's first and last bar.

    Gaps are detected by comparing the day numbers of consecutive bars, which avoids enumerating the missing days.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("price_date")
    bars = prices.filter("symbol is not null").join(
        number_trading_days(trading_days), "price_date"
    )
    return bars.select(
        "symbol",
        lag("next_day").over(symbol_window).alias("gap_start"),
        col("previous_day").alias("gap_end"),
        (expr("day_number - 1") - lag("day_number").over(symbol_window)).alias(
            "missing_days"
        ),
    ).filter("missing_days > 0")


def compute_arrival_delays(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the seconds from market close to each symbol's first pull of that close."""
    delay_counts = (
        accepted(bars)
        .filter("symbol is not null and close_price is not null")
        .groupBy("symbol", "price_date")
        .agg(F.min("ingested_at_ts").alias("first_pull"))
        .filter("first_pull is not null")
        .join(trading_days.withColumnRenamed("trade_date", "price_date"), "price_date")
        .groupBy(
            "price_date", seconds_between("closes_at", "first_pull").alias("delay")
        )
        .agg(count("*").alias("symbols"))
    )
    return (
        with_running_total(delay_counts, ["price_date"], ["delay"], col("symbols"))
        .groupBy("price_date")
        .agg(
            expr("sum(symbols) as symbols"),
            expr("min(delay) as min_delay"),
            expr(
                "min(delay) filter (where 100 * running_total >= 50 * group_total) as median_delay"
            ),
            expr(
                "min(delay) filter (where 100 * running_total >= 95 * group_total) as p95_delay"
            ),
            expr("max(delay) as max_delay"),
        )
    )


def compute_company_coverage(prices: DataFrame, pulls: DataFrame) -> DataFrame:
    """Count the fact table's company lookup outcomes per symbol, and suggest a ticker for unmatched symbols.

    A ticker's versions are contiguous from its first pull onward, so that date determines every outcome and the
    fact table does not need to be built.
    """
    symbol_tickers = materialize(get_symbol_ticker_pairs(pulls))
    first_pulls = symbol_tickers.groupBy(col("ticker").alias("symbol")).agg(
        expr("date(min(first_pull)) as known_since")
    )
    latest_tickers = latest_per_key(symbol_tickers, ["symbol"], "last_pull", ["ticker"])
    on_or_after_epoch = f"price_date >= date '{EPOCH}'"
    counts = (
        prices.join(first_pulls, "symbol", "left")
        .groupBy("symbol")
        .agg(
            expr("count(*) as price_rows"),
            expr(
                f"count_if({on_or_after_epoch} and price_date >= known_since) as matched"
            ),
            expr(
                f"count_if({on_or_after_epoch} and price_date < known_since) as back_extended"
            ),
            expr(
                f"count_if(not {on_or_after_epoch} and known_since is not null) as before_epoch"
            ),
            expr("count_if(known_since is null) as unknown_company"),
        )
    )
    suggested_ticker_expr = "if(unknown_company > 0, ticker, null) as suggested_ticker"
    return counts.join(latest_tickers, "symbol", "left").selectExpr(
        *counts.columns, suggested_ticker_expr
    )
