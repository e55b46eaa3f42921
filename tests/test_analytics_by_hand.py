"""Test the market reports on small inputs against expected values calculated by hand from their definitions."""

from __future__ import annotations

from math import log, sqrt
from statistics import stdev

import pytest

from quotelake.analytics import queries
from tests.builders import (
    bar,
    calendar_rows,
    overview_row,
    profile,
    format_timestamp,
    weekdays,
    write_tables,
)
from tests.worked import (
    assert_rows_equal,
    make_price_row_from_closes,
    company,
    day,
    moment,
)

YEAR_WEEKDAYS = weekdays(day("01-01"), day("12-31"))
THU, FRI, MON, TUE, WED, THU2, FRI2 = WEEK = weekdays(day("01-04"), day("01-12"))


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, prices=(), profiles=()):
        tables = {
            "bronze_time_series_daily": prices,
            "bronze_overview": profiles,
            "trading_days": calendar_rows(YEAR_WEEKDAYS),
        }
        return query(spark, write_tables(tmp_path, **tables))

    return run_report


def test_daily_returns_span_weekends_but_not_missing_or_zero_closes(report):
    prices = [
        make_price_row_from_closes("A", WEEK, [10, 10, 15, 0, 6, 3]),
        make_price_row_from_closes("A", [day("01-06")], [99]),
        make_price_row_from_closes(None, WEEK, [1, 2]),
    ]
    assert_rows_equal(
        report(queries.daily_returns, prices),
        ("A", THU, 10, 100, None, None, None),
        ("A", FRI, 10, 100, 10, 0, 0),
        ("A", MON, 15, 100, 10, 0.5, log(1.5)),
        ("A", WED, 6, 100, None, None, None),
        ("A", THU2, 3, 100, 6, -0.5, log(0.5)),
    )


def test_rolling_indicators_respect_minimum_periods_and_window_bounds(report):
    closes = [500, *range(2, 254)]
    rows = sorted(
        report(
            queries.rolling_price_indicators,
            [make_price_row_from_closes("A", YEAR_WEEKDAYS, closes)],
        ).collect()
    )
    returns = [log(close / prev_close) for prev_close, close in zip(closes, closes[1:])]
    assert [rows[n].sma_20 for n in (18, 19, 20)] == [None, pytest.approx(35.45), 11.5]
    assert [rows[n].sma_50 for n in (48, 49, 50)] == [None, pytest.approx(35.48), 26.5]
    assert [rows[n].high_252 for n in (0, 251, 252)] == [500, 500, 253]
    expected = [
        None,
        *(
            pytest.approx(stdev(window) * sqrt(252))
            for window in (returns[:15], returns[1:21])
        ),
    ]
    assert [rows[n].volatility_20 for n in (14, 15, 21)] == expected


def test_monthly_bars_use_first_non_null_open_and_latest_company_attributes(report):
    days = [day("01-06"), day("01-10"), day("01-30"), day("01-31"), day("02-01")]
    bars = [
        {"4. close": "5"},
        bar("6", "10", open="4", high="9", low="-1"),
        bar("7", "-3"),
        0,
        {"4. close": "8"},
    ]
    profiles = [company("A"), company("A", "01-30", None, Sector="OIL")]
    assert_rows_equal(
        report(
            queries.monthly_price_bars,
            [make_price_row_from_closes("A", days, bars)],
            profiles,
        ),
        ("A", day("01-01"), 3, 4, 9, -1, 7, 7, day("01-30"), "OIL", None),
        ("A", day("02-01"), 1, None, None, None, 8, None, day("02-01"), "OIL", None),
    )


def test_closes_are_forward_filled_over_trading_days_until_last_valid_close(report):
    assert_rows_equal(
        report(
            queries.calendar_filled_closes,
            [make_price_row_from_closes("A", WEEK, [3, None, 0, 4, -1])],
        ),
        ("A", THU, 3, THU, 0),
        ("A", FRI, 3, THU, 1),
        ("A", MON, 3, THU, 2),
        ("A", TUE, 4, TUE, 0),
    )


def test_max_drawdown_breaks_ties_by_earliest_date(report):
    closes_by_symbol = {
        "TIED": [8, 8, 4, 8, 16, 8],
        "RISING": [1, 1, 2],
        "SUNK": [4, 1, 3],
    }
    assert_rows_equal(
        report(
            queries.max_drawdown,
            [
                make_price_row_from_closes(symbol, WEEK, closes)
                for symbol, closes in closes_by_symbol.items()
            ],
        ),
        ("TIED", 0.5, THU, MON, TUE),
        ("RISING", 0, None, None, None),
        ("SUNK", 0.75, THU, FRI, None),
    )


def test_exponential_averages_update_per_row_and_preserve_variance_across_gaps(report):
    volatility = log(2) * sqrt(252)
    assert_rows_equal(
        report(
            queries.exponential_averages,
            [make_price_row_from_closes("A", WEEK, [351, 702, None, 405, 405])],
        ),
        ("A", THU, 351.0, 351.0, None),
        ("A", FRI, 405.0, 377.0, volatility),
        ("A", TUE, 405.0, 405 - 28 * 25 / 27, volatility),
        ("A", WED, 405.0, 405 - 28 * (25 / 27) ** 2, volatility * sqrt(0.94)),
    )


def test_beta_is_two_when_half_the_market_is_flat_and_requires_sixty_returns(report):
    prices = [
        make_price_row_from_closes("SWING", YEAR_WEEKDAYS[:61], [1, 2] * 31),
        make_price_row_from_closes("FLAT", YEAR_WEEKDAYS[:61], [5] * 61),
    ]
    prices += [
        make_price_row_from_closes("SHORT", YEAR_WEEKDAYS[70:130], [1, 3] * 30),
        make_price_row_from_closes("ALONE", YEAR_WEEKDAYS[140:201], [7] * 61),
    ]
    expected = [
        ("SWING", 2024, 60, 2.0, 1.0),
        ("FLAT", 2024, 60, 0, None),
        ("ALONE", 2024, 60, None, None),
    ]
    assert_rows_equal(report(queries.market_beta, prices), *expected)


def test_momentum_breaks_ties_by_symbol_and_requires_exact_month_end_close(report):
    month_ends = [day("01-31"), day("04-30"), day("05-31")]
    prices = [
        make_price_row_from_closes("B", month_ends, [10, 20, 30]),
        make_price_row_from_closes("A", month_ends, [1, 2]),
        make_price_row_from_closes("C", month_ends, [10, 5, 4]),
    ]
    prices += [
        make_price_row_from_closes("EARLY", [day("01-30"), *month_ends[1:]], [1, 9, 9])
    ]
    april = day("04-01")
    expected = [(april, 1, 1, 1, -0.2), (april, 2, 1, 0, None), (april, 4, 1, 1, 0.5)]
    assert_rows_equal(report(queries.momentum_quintile_returns, prices), *expected)


def test_sector_index_uses_previous_day_sector_and_market_cap(report):
    prices = [
        make_price_row_from_closes("A", WEEK, [10, 20, 10]),
        make_price_row_from_closes("B", WEEK, [10, 10, 12]),
        make_price_row_from_closes("C", WEEK, [1, 9, 1]),
    ]
    profiles = [
        company("A", cap=100),
        company("A", "01-05", 100, Sector="OIL"),
        company("B", cap=300),
    ]
    assert_rows_equal(
        report(
            queries.sector_cap_weighted_index, prices, [*profiles, company("C", cap=0)]
        ),
        ("RETAIL", FRI, 2, 400, 0.25, 125.0),
        ("RETAIL", MON, 1, 300, 0.2, 150.0),
        ("OIL", MON, 1, 100, -0.5, 50.0),
    )


def test_top_movers_are_limited_to_three_with_ties_broken_by_symbol(report):
    close_by_symbol = {
        "a": 15,
        "B": 15,
        "C": 15,
        "D": 20,
        "E": 10,
        "F": 5,
        "NO SECTOR": 90,
    }
    prices = [
        make_price_row_from_closes(symbol, WEEK, [10, close])
        for symbol, close in close_by_symbol.items()
    ]
    assert_rows_equal(
        report(queries.sector_top_movers, prices, map(company, "aBCDEF")),
        ("RETAIL", FRI, "gainer", 1, "D", "D Corp", 1.0),
        ("RETAIL", FRI, "gainer", 2, "B", "B Corp", 0.5),
        ("RETAIL", FRI, "gainer", 3, "C", "C Corp", 0.5),
        ("RETAIL", FRI, "loser", 1, "F", "F Corp", -0.5),
    )


def test_rollup_distinguishes_null_groups_from_subtotals(report):
    prices = [
        make_price_row_from_closes(
            "A", [THU, FRI, day("02-01")], [2, bar("9", "-1"), bar("9", "0")]
        ),
        make_price_row_from_closes(None, [THU], [3]),
    ]
    assert_rows_equal(
        report(queries.traded_value_rollup, prices, [company("A")]),
        ("month", "NYSE", "RETAIL", day("01-01"), 1, 1, 100, 200),
        ("month", "NYSE", "RETAIL", day("02-01"), 1, 1, 0, 0),
        ("month", None, None, day("01-01"), 1, 0, 100, 300),
        ("sector", "NYSE", "RETAIL", None, 2, 1, 100, 200),
        ("sector", None, None, None, 1, 0, 100, 300),
        ("exchange", "NYSE", None, None, 2, 1, 100, 200),
        ("exchange", None, None, None, 1, 0, 100, 300),
        ("total", None, None, None, 3, 1, 200, 500),
    )


def test_change_log_is_case_sensitive_and_null_safe(report):
    profiles = [
        company("A"),
        company("A", "02-01", None, Sector="retail"),
        company("A", "03-01", -5, Sector="retail"),
    ]
    assert_rows_equal(
        report(queries.company_change_log, profiles=[*profiles, company("B")]),
        ("A", moment("02-01"), "sector", "RETAIL", "retail"),
        ("A", moment("02-01"), "market_cap", "1000", None),
        ("A", moment("03-01"), "market_cap", None, "-5"),
    )


def test_month_end_snapshot_includes_version_expiring_exactly_at_cutoff(report):
    profiles = [
        company("A", "11-30T23:59:59", 5),
        company("A", "12-01", 1),
        company("B", "11-01", 5),
    ]
    profiles += [
        company("C", "11-02", 3),
        company("D", "12-05", None),
        company("E", "12-05", 1, Sector=None),
    ]
    november, december = day("11-01"), day("12-01")
    snapshots_df = report(queries.company_month_end_snapshots, profiles=profiles)
    assert_rows_equal(
        snapshots_df.select("month", "ticker", "market_cap", "cap_rank"),
        *((november, *row) for row in [("A", 5, 1), ("B", 5, 1), ("C", 3, 3)]),
        *(
            (december, *row)
            for row in [
                ("A", 1, 3),
                ("B", 5, 1),
                ("C", 3, 2),
                ("D", None, None),
                ("E", 1, 1),
            ]
        ),
    )


def test_equal_classifications_merge_only_when_adjacent(report):
    profiles = [
        company("A", cap=7),
        company("A", "02-01", 2),
        company("A", "03-01", None, Sector=None),
    ]
    assert_rows_equal(
        report(
            queries.company_classification_history,
            profiles=[*profiles, company("A", "04-01", 4)],
        ),
        (
            "A",
            "RETAIL",
            "SHOPS",
            "NYSE",
            moment("01-01"),
            moment("03-01"),
            False,
            2,
            2,
            7,
        ),
        (
            "A",
            None,
            "SHOPS",
            "NYSE",
            moment("03-01"),
            moment("04-01"),
            False,
            1,
            None,
            None,
        ),
        ("A", "RETAIL", "SHOPS", "NYSE", moment("04-01"), None, True, 1, 4, 4),
    )


def test_lookahead_report_compares_point_in_time_sector_with_current_sector(report):
    prices = [
        make_price_row_from_closes("A", WEEK, [2, bar("3", "-1"), -4]),
        make_price_row_from_closes("UNKNOWN", WEEK, [1]),
    ]
    assert_rows_equal(
        report(
            queries.lookahead_bias_report,
            prices,
            [company("A"), company("A", "01-08", Sector=None)],
        ),
        (day("01-01"), "RETAIL", None, True, 2, 1, 200),
        (day("01-01"), None, None, False, 1, 1, 0),
    )


def test_chained_ticker_renames_resolve_to_one_identity_group(report):
    responses = [
        ("c", "C", "2024-01-01"),
        ("C", "B", "2024-02-01"),
        ("B", "A", "2024-02-01"),
        (None, "Z", "2024-01-01"),
    ]
    profiles = [
        overview_row(symbol, format_timestamp(ingested_at), profile(ticker))
        for symbol, ticker, ingested_at in responses
    ]
    profiles += [overview_row("Z", None, profile("A", MarketCapitalization="None"))]
    expected = [*((symbol, "A", 4, "B") for symbol in "ABCc"), ("Z", "Z", 1, "Z")]
    assert_rows_equal(
        report(queries.ticker_identity_groups, profiles=profiles), *expected
    )
