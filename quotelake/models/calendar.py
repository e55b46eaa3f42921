"""The exchange calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame


def number_trading_days(trading_days: DataFrame) -> DataFrame:
    """Return each trading day as ``price_date``, with its ``day_number``, ``previous_day`` and ``next_day``.

    The calendar fits in one array: it has one row per date regardless of market size, about 100 KB per century.
    """
    adjacent_days = "get(days, n - 1) as previous_day, get(days, n + 1) as next_day"
    numbered = f"transform(days, (day, n) -> struct(day as price_date, n + 1 as day_number, {adjacent_days}))"
    return trading_days.selectExpr(
        "sort_array(collect_set(trade_date)) as days"
    ).selectExpr(f"inline({numbered})")
