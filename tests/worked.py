"""Row builders and assertions for small test cases with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    bar,
    overview_row,
    price_row,
    profile,
    series,
    format_timestamp,
)


def day(month_day: str) -> date:
    """Parse an ``MM-DD`` string as a date in 2024."""
    return date.fromisoformat(f"2024-{month_day}")


def moment(text: str) -> datetime:
    return datetime.fromisoformat(f"2024-{text}")


def make_price_row_from_closes(symbol: str | None, dates, values) -> tuple:
    """Build one price pull row from a closing price or full bar per date, skipping dates whose value is None."""
    values_by_date = {
        price_date: value
        for price_date, value in zip(dates, values)
        if value is not None
    }
    bars = {
        price_date: value if isinstance(value, dict) else bar(str(value))
        for price_date, value in values_by_date.items()
    }
    return price_row(symbol, format_timestamp("2024-12-01"), series(bars))


def company(
    ticker: str, pulled_at: str = "01-01", cap: int | None = 1000, **fields
) -> tuple:
    payload = profile(
        ticker, MarketCapitalization=None if cap is None else str(cap), **fields
    )
    return overview_row(ticker, format_timestamp(moment(pulled_at)), payload)


def assert_rows_equal(df: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame has exactly the expected rows, ignoring order and comparing floats approximately."""
    unmatched_rows = list(map(tuple, df.collect()))
    for row in expected:
        approx_row = tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        assert approx_row in unmatched_rows, unmatched_rows
        unmatched_rows.remove(approx_row)
    assert not unmatched_rows
