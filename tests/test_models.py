"""Tests for the business rules of the staging, dimension and fact models."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from quotelake.models import companies, fact, prices, queries, revisions
from quotelake.models.screening import StrictTypingError
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    bar,
    bronze,
    overview_row,
    price_row,
    profile,
    series,
    format_timestamp,
    write_tables,
)
from tests.comparing import collect_rows

PROFILES = [
    overview_row("AAA", format_timestamp("2024-01-10T08:00")),
    overview_row(
        "AAA", format_timestamp("2024-01-20T08:00"), profile("AAA", Sector="MORNING")
    ),
    overview_row(
        "AAA", format_timestamp("2024-01-20T18:00"), profile("AAA", Sector="EVENING")
    ),
    overview_row(
        "AAA",
        format_timestamp("2024-02-01"),
        profile("AAA", Sector="UNTYPED", MarketCapitalization="None"),
    ),
    overview_row("AAA", "sometime", profile("AAA", Sector="TIMELESS")),
    overview_row("AAA", format_timestamp("2024-03-01"), {"Information": "slow down"}),
]
# The last payload is intentionally truncated.
PRICES = [
    price_row(
        "AAA",
        "2024-02-01",
        series({day: bar("1") for day in ("1969-12-31", "2024-01-02", "2024-01-19")}),
    ),
    price_row(
        "AAA",
        "2024-02-02",
        series({"2024-01-19": bar("N/A"), "2024-01-20": bar("2"), "latest": bar("2")}),
    ),
    price_row("aaa", format_timestamp("2024-02-02"), series({"2024-01-20": bar("3")})),
    price_row(
        "AAA",
        format_timestamp("2024-02-03"),
        '{"Time Series (Daily)": {"2024-01-20": {"4. close": "9"}',
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("models"),
        bronze_overview=PROFILES,
        bronze_time_series_daily=PRICES,
    )


def test_fact_uses_dimension_version_as_of_price_date(spark, folder):
    queries.fct_daily_prices(spark, folder)
    columns = [
        "symbol",
        "price_date",
        "close_price",
        "sector",
        "company_info_valid_from",
    ]
    actual = collect_rows(spark.table("fct_daily_prices"), *columns)
    assert actual == Counter(
        [
            ("AAA", date(1969, 12, 31), 1, None, None),
            ("AAA", date(2024, 1, 2), 1, "RETAIL", datetime(2024, 1, 10, 8)),
            ("AAA", date(2024, 1, 19), 1, "RETAIL", datetime(2024, 1, 10, 8)),
            ("AAA", date(2024, 1, 20), 2, "EVENING", datetime(2024, 1, 20, 18)),
            ("aaa", date(2024, 1, 20), 3, None, None),
        ]
    )


def test_models_are_published_with_quarantine_tables(spark, folder):
    for query in (
        queries.stg_overview,
        queries.stg_daily_prices,
        queries.dim_company_overview_scd2,
    ):
        query(spark, folder)
    assert collect_rows(spark.table("stg_overview"), "sector") == {("EVENING",): 1}
    assert collect_rows(spark.table("stg_overview_quarantine"), "reason", "record") == {
        ("bad_market_cap", "None"): 1
    }
    reasons = collect_rows(
        spark.table("dim_company_overview_scd2_quarantine"), "reason"
    )
    assert reasons == {("bad_market_cap",): 1, ("unreadable_time",): 1}
    quarantined = {
        row.reason: row for row in spark.table("stg_daily_prices_quarantine").collect()
    }
    date_keys = {reason: row.date_key for reason, row in quarantined.items()}
    assert date_keys == {
        "bad_number": "2024-01-19",
        "bad_date": "latest",
        "invalid_json": None,
    }
    assert (
        quarantined["invalid_json"].record == PRICES[-1][-1]
        and '"4. close":"N/A"' in quarantined["bad_number"].record
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.stg_overview,
        queries.stg_daily_prices,
        queries.dim_company_overview_scd2,
        queries.fct_daily_prices,
    ],
)
def test_strict_mode_fails_on_rows_that_would_be_quarantined(
    spark, folder, tmp_path, query
):
    with pytest.raises(Exception, match="Strict typing refused"):
        query(spark, folder, strict=True).collect()
    clean_dir = write_tables(
        tmp_path,
        bronze_overview=[PROFILES[0], PROFILES[-1]],
        bronze_time_series_daily=PRICES[:1],
    )
    assert query(spark, clean_dir, strict=True).count() > 0


@pytest.mark.parametrize(
    ("reason", "profiles", "bars"),
    [
        ("bad_market_cap", PROFILES[3:4], []),
        ("unreadable_time", PROFILES[4:5], []),
        ("invalid_json", [], PRICES[3:]),
        ("bad_date", [], [price_row("A", None, series({"latest": bar("1")}))]),
        (
            "bad_number",
            [],
            [
                price_row(
                    "A", None, series({"2024-01-02": bar("1", volume="\x007\x7f")})
                )
            ],
        ),
    ],
)
def test_strict_mode_fails_for_each_quarantine_reason(spark, reason, profiles, bars):
    with pytest.raises(StrictTypingError, match=reason):
        fact.build_daily_fact(
            bronze(spark, [PROFILES[0], *profiles], [PRICES[0], *bars]), strict=True
        )


def test_lenient_mode_keeps_rows_and_nulls_invalid_numbers(spark, folder):
    assert collect_rows(
        queries.stg_overview(spark, folder, lenient=True), "sector", "market_cap"
    ) == {("UNTYPED", None): 1}
    restated_df = queries.stg_daily_prices(spark, folder, lenient=True).filter(
        "price_date = '2024-01-19'"
    )
    assert collect_rows(restated_df, "close_price", "volume") == {(None, 100): 1}
    assert collect_rows(spark.table("stg_daily_prices_quarantine"), "reason") == {
        ("bad_date",): 1,
        ("invalid_json",): 1,
    }


def test_quarantine_tables_are_written_to_given_database(spark, folder, database):
    for query in (
        queries.stg_overview,
        queries.dim_company_overview_scd2,
        queries.stg_daily_prices,
    ):
        assert collect_rows(query(spark, folder, database=database)) == collect_rows(
            query(spark, folder)
        )
    assert [database.read(table).count() for table in database.tables().values()] == [
        1,
        2,
        3,
    ]


def test_long_numbers_and_deep_nesting_in_extra_fields_do_not_drop_rows(spark):
    extra_fields = f'"long": {"7" * 1200}, "deep": {"[" * 1500}{"]" * 1500}'
    profiles = [f'{{"Symbol": "A", {extra_fields}}}', {"Symbol": "B", "long": 7**1500}]
    tables = bronze(
        spark,
        [overview_row(None, None, payload) for payload in profiles],
        [
            price_row(
                "A",
                None,
                f'{{"Time Series (Daily)": {{"2024-01-02": {{"4. close": "1"}}}}, {extra_fields}}}',
            )
        ],
    )
    assert (
        companies.get_latest_profiles(
            companies.parse_overview_pulls(tables.overview)
        ).count()
        == 2
    )
    assert prices.stage_prices(tables.time_series_daily).count() == 1


def test_unquoted_numbers_are_cast_from_original_text(spark):
    payload = '{"Time Series (Daily)": {"2024-01-02": {"4. close": 12345678901234567890.1234567895}}}'
    tables = bronze(
        spark,
        [
            overview_row(
                "A", None, f'{{"Symbol": 1.50, "MarketCapitalization": {cap}}}'
            )
            for cap in ("7", "8.0", "9e0")
        ],
        [price_row("A", None, payload)],
    )
    profiles_df = companies.get_latest_profiles(
        companies.parse_overview_pulls(tables.overview)
    )
    assert collect_rows(profiles_df, "ticker", "market_cap") == {("1.50", 7): 1}
    staged_row = prices.stage_prices(tables.time_series_daily).first()
    assert staged_row.close_price == Decimal("12345678901234567890.123456790")


def test_models_are_unaffected_by_row_order_and_duplicate_loads(spark):
    tables = generate_edge_case_tables()
    overview = tables["bronze_overview"]
    bars = tables["bronze_time_series_daily"]
    expected = fact.build_all_models(bronze(spark, overview, bars))
    actual = fact.build_all_models(
        bronze(spark, overview[::-1] + overview, bars[::-1] + bars)
    )
    for name, model_df in expected.items():
        assert collect_rows(model_df) == collect_rows(actual[name])


def test_hot_key_bar_versions_are_ranked_and_compared_across_partitions(
    uncoalesced_spark,
):
    times = [datetime(2024, 1, 3) + timedelta(minutes=7 * n) for n in range(400)]
    rows = [
        price_row(
            "HOT", format_timestamp(time), series({"2024-01-02": bar(str(n // 3))})
        )
        for n, time in enumerate(times)
    ]
    pulls_df = bronze(uncoalesced_spark, prices=rows * 2).time_series_daily
    ranks = collect_rows(
        revisions.build_bar_history(pulls_df),
        "ingested_at_ts",
        "recency_rank",
        "copies",
    )
    assert ranks == Counter((time, 400 - n, 2) for n, time in enumerate(times))
    restatements = collect_rows(
        revisions.find_restatements(pulls_df),
        "previous_pulled_at",
        "restated_at",
        "new_close",
    )
    assert restatements == Counter(
        (times[n - 1], times[n], n // 3) for n in range(3, 400, 3)
    )
