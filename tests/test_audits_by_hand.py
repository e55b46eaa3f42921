"""Test the audits on small inputs against expected values calculated by hand. The malformed payloads are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from quotelake.models.queries import fct_as_known_at
from quotelake.quality import queries
from tests.builders import (
    bar,
    calendar_rows,
    overview_row,
    price_row,
    profile,
    series,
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

THU, FRI, MON, TUE, WED, THU2, FRI2 = WEEK = weekdays(day("01-04"), day("01-12"))
PROFILES, PRICES = "overview", "time_series_daily"


@pytest.fixture
def audit(spark, tmp_path):
    def run_audit(query, prices=(), profiles=(), **extra_tables):
        tables = {
            "bronze_time_series_daily": prices,
            "bronze_overview": profiles,
            "trading_days": calendar_rows(WEEK),
        }
        return query(spark, write_tables(tmp_path, **tables, **extra_tables))

    return run_audit


def test_cast_rejects_report_malformed_non_null_values(audit):
    prices = [
        price_row(
            "A",
            "t",
            series(
                {"2024-02-30": {"1. open": "", "2. high": None, "5. volume": "1.5"}}
            ),
        )
    ] * 2
    profiles = [
        overview_row(None, "t", profile("A", MarketCapitalization=cap))
        for cap in ("-", {"a": 1}, " 7 ")
    ]
    assert_rows_equal(
        audit(
            queries.cast_rejects,
            prices,
            [*profiles, overview_row("B", "t", {"MarketCapitalization": "-"})],
        ),
        (PROFILES, None, "t", None, "MarketCapitalization", "-", 1),
        (PRICES, "A", "t", "2024-02-30", "date", "2024-02-30", 2),
        (PRICES, "A", "t", "2024-02-30", "1. open", "", 2),
        (PRICES, "A", "t", "2024-02-30", "5. volume", "1.5", 2),
    )


def test_unusable_payloads_are_classified_by_first_matching_reason(audit):
    profiles = [
        overview_row("A", ingested_at, {"Note": None})
        for ingested_at in ("2024-01-02", "2024-03-04", "unreadable")
    ]
    profiles += [
        overview_row("A", None, {"Symbol": "A", "Note": "x"}),
        overview_row(None, None, '{"Note": "x"} x'),
    ]
    prices = [
        price_row("A", None, payload)
        for payload in ({}, series({}), [], series({"latest": 1}))
    ]
    assert_rows_equal(
        audit(queries.unusable_payloads, prices, profiles),
        (PROFILES, "A", "notice", 3, moment("01-02"), moment("03-04")),
        (PROFILES, None, "invalid_json", 1, None, None),
        (PRICES, "A", "empty", 1, None, None),
        (PRICES, "A", "other_shape", 2, None, None),
    )


def test_key_drift_counts_top_level_keys_by_type(audit):
    profiles = [
        overview_row("A", "2024-01-02", {"k": "1"}),
        overview_row(None, "2024-03-04", {"k": "2", "K": None}),
    ]
    profiles += [overview_row("A", None, {"k": 1}), overview_row("A", None, [{"k": 1}])]
    assert_rows_equal(
        audit(
            queries.payload_key_drift,
            [price_row("A", None, {"k": {"inner": True}})] * 2,
            profiles,
        ),
        (PROFILES, "k", "string", 2, 1, moment("01-02"), moment("03-04")),
        (PROFILES, "K", "null", 1, 0, moment("03-04"), moment("03-04")),
        (PROFILES, "k", "number", 1, 1, None, None),
        (PRICES, "k", "object", 2, 1, None, None),
    )


def test_ingest_timestamps_are_parsed_to_utc(audit):
    timestamps = [
        "20240301T000000Z",
        "20240301T000000Z",
        "2024-03-01 01:00:00.5+02:00",
        "2024-02-30",
        None,
    ]
    assert_rows_equal(
        audit(
            queries.ingest_stamp_parse,
            profiles=[overview_row("A", timestamp) for timestamp in timestamps],
        ),
        (PROFILES, timestamps[0], "compact", moment("03-01"), day("03-01"), 2),
        (PROFILES, timestamps[2], "iso", moment("02-29T23:00:00.5"), day("02-29"), 1),
        (PROFILES, timestamps[3], "unreadable", None, None, 1),
        (PROFILES, None, "unreadable", None, None, 1),
    )


def test_each_fact_row_has_exactly_one_coverage_category(audit):
    prices = [
        make_price_row_from_closes("A", [date(1969, 12, 31), THU, FRI, MON], [1] * 4),
        make_price_row_from_closes("a", [THU], [1]),
    ]
    profiles = [
        company("A", "01-05T23:00"),
        *(overview_row("a", None, profile(ticker)) for ticker in "XY"),
    ]
    assert_rows_equal(
        audit(
            queries.point_in_time_coverage,
            [*prices, make_price_row_from_closes(None, [THU], [1])],
            profiles,
        ),
        ("A", 4, 2, 1, 1, 0, None),
        ("a", 1, 0, 0, 0, 1, "Y"),
        (None, 1, 0, 0, 0, 1, None),
    )


def test_gaps_span_weekends_and_quarantined_bars_within_listing_period(audit):
    prices = [
        make_price_row_from_closes("A", WEEK, [1, None, "N/A", 0, None, 1]),
        make_price_row_from_closes("A", [day("01-06"), day("01-14")], [1, 1]),
    ]
    assert_rows_equal(
        audit(queries.missing_trading_days, prices),
        ("A", FRI, MON, 2),
        ("A", WED, WED, 1),
    )


def test_bar_can_violate_multiple_rules_but_inverted_range_skips_range_check(audit):
    bars = [
        bar("2", low="2", high="3", open="3"),
        bar("9", low="3", high="2"),
        bar("0", "-1", low="1", high="2"),
    ]
    prices = [
        make_price_row_from_closes("A", WEEK, bars),
        make_price_row_from_closes(None, [day("01-06")], [{"4. close": "1"}]),
    ]
    assert_rows_equal(
        audit(queries.bar_consistency_violations, prices).select(
            "symbol", "price_date", "rule"
        ),
        ("A", FRI, "high_below_low"),
        *(
            ("A", MON, rule)
            for rule in ("nonpositive_price", "outside_range", "negative_volume")
        ),
        *((None, day("01-06"), rule) for rule in ("missing_value", "not_trading_day")),
    )


def test_arrival_delay_uses_first_arrival_per_symbol_and_rounds_down(audit):
    arrivals = [
        ("A", "20:59:59.5"),
        ("A", "23:00:00"),
        ("B", "21:00:10"),
        ("C", "21:00:20"),
        ("D", "21:01:00"),
    ]
    prices = [
        price_row(symbol, f"{THU}T{time}", series({THU: bar("1")}))
        for symbol, time in arrivals
    ]
    prices += [price_row("D", f"{THU}T12:00:00", series({THU: {"1. open": "1"}}))]
    assert_rows_equal(
        audit(queries.bar_arrival_delay, prices), (THU, 4, -1, 10, 60, 60)
    )


def test_reconciliation_accounts_for_every_ingested_bar(audit):
    prices = [
        make_price_row_from_closes("A", WEEK, [1, 2, "N/A"]),
        make_price_row_from_closes("A", [THU, "latest"], [3, 3]),
        price_row("A", None, "{"),
    ]
    assert_rows_equal(audit(queries.bar_reconciliation, prices), ("A", 5, 2, 1, 2, 1))


def test_mismatches_distinguish_spelling_variants_from_different_tickers(audit):
    requests = [
        ("A", "2024-01-01"),
        (" a", "2024-01-02"),
        (" a", "2024-01-09"),
        ("OLD", None),
        (None, None),
    ]
    profiles = [
        overview_row(symbol, ingested_at, profile("A"))
        for symbol, ingested_at in requests
    ]
    assert_rows_equal(
        audit(queries.symbol_ticker_mismatches, profiles=profiles),
        (" a", "A", "spelling", 2, moment("01-02"), moment("01-09")),
        ("OLD", "A", "other_ticker", 1, None, None),
        (None, "A", "no_symbol", 1, None, None),
    )


def test_watchlist_symbols_are_stale_only_past_freshness_thresholds(audit):
    today = day("12-22")
    watchlist = [
        ("A", 1, None, None),
        ("A", 1, None, None),
        ("A", 2, today, None),
        ("A", 3, None, today),
    ]
    watchlist += [("B", 1, None, day("12-23")), ("LATER", 1, day("12-23"), None)]
    profiles = [
        company("A", "12-20"),
        company("A", "12-22T00:00:01"),
        company("B", "12-14T23:59:59"),
    ]
    prices = [
        price_row("A", "2024-12-15", series({THU: bar("1")})),
        price_row("B", "2024-12-21", series({})),
    ]
    assert_rows_equal(
        audit(queries.watchlist_freshness, prices, profiles, watchlist=watchlist),
        ("A", PROFILES, 2, moment("12-20"), "pass"),
        ("A", PRICES, 2, moment("12-15"), "warn"),
        ("B", PROFILES, 1, moment("12-14T23:59:59"), "error"),
        ("B", PRICES, 1, None, "never"),
    )


def test_failing_row_is_reported_once_per_failed_check(audit):
    prices = [
        make_price_row_from_closes(
            "A", WEEK, [bar("100000", "0"), bar("100001", "-1"), {"5. volume": "1"}]
        )
    ]
    assert_rows_equal(
        audit(
            queries.check_failure_rows, prices, [company("A", cap=-1, Exchange="nyse")]
        ),
        (
            "stg_overview",
            "accepted_values",
            "exchange",
            "warn",
            "A",
            None,
            None,
            "nyse",
            None,
        ),
        (
            "dim_company_overview_scd2",
            "between",
            "market_cap",
            "warn",
            "A",
            None,
            moment("01-01"),
            None,
            -1,
        ),
        (
            "stg_daily_prices",
            "not_null",
            "close_price",
            "error",
            "A",
            MON,
            None,
            None,
            None,
        ),
        (
            "fct_daily_prices",
            "not_null",
            "close_price",
            "error",
            "A",
            MON,
            None,
            None,
            None,
        ),
        (
            "fct_daily_prices",
            "between",
            "close_price",
            "warn",
            "A",
            FRI,
            None,
            None,
            100_001,
        ),
        ("fct_daily_prices", "between", "volume", "warn", "A", FRI, None, None, -1),
    )


def test_fct_as_known_at_includes_cutoff_timestamp_and_excludes_later_data(audit):
    ingestions = [
        ("A", format_timestamp("2024-07-01"), "1"),
        ("A", format_timestamp("2024-07-01T00:00:01"), "2"),
        ("B", "2024-06-01", "3"),
    ]
    prices = [
        price_row(symbol, ingested_at, series({THU: bar(close)}))
        for symbol, ingested_at, close in [*ingestions, ("C", None, "4")]
    ]
    as_of_df = audit(
        fct_as_known_at,
        prices,
        [company("A"), company("A", "07-02", Sector="OIL"), company("B", "07-02")],
    )
    columns = ["symbol", "close_price", "sector", "company_info_valid_to"]
    assert_rows_equal(
        as_of_df.select(*columns), ("A", 1, "RETAIL", None), ("B", 3, None, None)
    )
