"""Tests for quality gating, resumed builds, and equivalence of incremental jobs to a full rebuild."""

from __future__ import annotations

from datetime import date, datetime
from itertools import count

import pytest

from quotelake.ingest.bronze import BRONZE_PRICES
from quotelake.models import tables
from quotelake.models.fact import build_all_models
from quotelake.models.tables import FCT_DAILY_PRICES, MODELS, STG_OVERVIEW
from quotelake.plans import incremental
from quotelake.plans.backfill import backfill_fact
from quotelake.plans.build import build_warehouse
from quotelake.plans.refresh import refresh_warehouse
from quotelake.quality.suite import CHECK_REPORT
from quotelake.sources.database import Database
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    bar,
    bronze,
    overview_row,
    price_row,
    profile,
    response_row,
    series,
    format_timestamp,
    table,
)
from tests.comparing import collect_rows

DAYS = ["2024-01-15", "2024-02-10", "2024-02-20", "2024-03-15"]
PROFILES = [
    overview_row(symbol, format_timestamp(day))
    for symbol in ("AAA", "BBB")
    for day in ("2024-01-10", "2024-03-10")
]
PRICES = [
    price_row(
        symbol, format_timestamp("2024-04-01"), series({day: bar("1") for day in DAYS})
    )
    for symbol in ("AAA", "BBB")
]
LATE_PROFILES = [
    overview_row(
        "AAA", format_timestamp("2024-02-15"), profile("AAA", Sector="ENERGY")
    ),
    overview_row("AAA", format_timestamp("2024-01-05")),
    overview_row(
        "AAA",
        format_timestamp("2024-05-01"),
        profile("AAA", MarketCapitalization="None"),
    ),
    overview_row("CCC", "unreadable"),
]
LATE_PRICES = [
    price_row(
        "AAA",
        format_timestamp("2024-03-20"),
        series({"2023-12-29": bar("7"), "2024-03-15": bar("7")}),
    ),
    price_row(
        "AAA",
        format_timestamp("2024-04-02"),
        series({day: bar("2") for day in DAYS[:3]} | {"latest": bar("2")}),
    ),
    price_row(None, None, series({"2024-03-15": bar("3")})),
]
QUARANTINE_TABLES = [
    tables.STG_OVERVIEW_QUARANTINE,
    tables.DIM_COMPANY_QUARANTINE,
    tables.STG_DAILY_PRICES_QUARANTINE,
]


def outcomes(results) -> list[tuple[str, str]]:
    return [(results[name].action, results[name].status) for name in MODELS]


def test_check_error_skips_downstream_models_but_persists_failing_model(
    spark, database
):
    results = build_warehouse(
        bronze(spark, PROFILES + LATE_PROFILES, PRICES + LATE_PRICES), database
    )
    assert outcomes(results) == [
        ("built", "pass"),
        ("built", "error"),
        ("built", "pass"),
        ("skipped", "skipped"),
    ]
    assert [database.has(model) for model in MODELS.values()] == [
        True,
        True,
        True,
        False,
    ]
    assert [database.read(quarantine).count() for quarantine in QUARANTINE_TABLES] == [
        1,
        2,
        1,
    ]
    failed_checks_df = database.read(CHECK_REPORT).filter("status != 'pass'")
    assert collect_rows(failed_checks_df) == {
        ("stg_daily_prices", "not_null", "symbol", "error", 1, "error"): 1
    }
    with pytest.raises(incremental.NeedsFullBuildError):
        incremental.refresh_fact(database, bronze(spark, prices=PRICES))


def test_warnings_and_unrelated_model_errors_do_not_block_build(spark, database):
    invalid_profile = overview_row(
        "AAA",
        format_timestamp("2024-03-20"),
        profile("AAA", Sector=None, MarketCapitalization="-1"),
    )
    results = build_warehouse(
        bronze(spark, [*PROFILES, invalid_profile], PRICES), database
    )
    assert outcomes(results) == [
        ("built", "error"),
        ("built", "pass"),
        ("built", "warn"),
        ("built", "pass"),
    ]


def test_excluded_models_are_not_rebuilt_and_downstream_models_read_stored_tables(
    spark, database
):
    source = bronze(spark, PROFILES, PRICES)
    dimension_models = [tables.DIM_COMPANY.name]
    assert (
        build_warehouse(source, database, exclude=dimension_models)[
            FCT_DAILY_PRICES.name
        ].action
        == "skipped"
    )
    staging_models = [STG_OVERVIEW.name, tables.STG_DAILY_PRICES.name]
    results = build_warehouse(bronze(spark, PROFILES), database, exclude=staging_models)
    assert [action for action, _ in outcomes(results)] == [
        "excluded",
        "excluded",
        "built",
        "built",
    ]
    assert results[FCT_DAILY_PRICES.name].row_count == 8
    resumed = build_warehouse(
        bronze(spark, PROFILES, PRICES[:1]), database, resume=True
    )
    assert [action for action, _ in outcomes(resumed)] == [
        "built",
        "built",
        "reused",
        "built",
    ]
    assert resumed[FCT_DAILY_PRICES.name].row_count == 4
    with pytest.raises(ValueError, match="nonsense"):
        build_warehouse(source, database, exclude=["nonsense"])


def test_resume_rebuilds_stale_fact_from_previous_build(spark, database, interrupt):
    build_warehouse(bronze(spark, PROFILES, PRICES[:1]), database)
    full_bronze = bronze(spark, PROFILES, PRICES)
    assert interrupt(lambda: build_warehouse(full_bronze, database), at_publish=5)
    assert database.read(FCT_DAILY_PRICES).count() == 4
    results = build_warehouse(
        bronze(spark), Database(spark, database.folder.location), resume=True
    )
    assert [action for action, _ in outcomes(results)] == [
        "reused",
        "reused",
        "reused",
        "built",
    ]
    assert database.read(FCT_DAILY_PRICES).count() == 8


def test_incremental_update_matches_rebuild_after_interruptions_and_reruns(
    spark, database, interrupt
):
    initial_batch = bronze(spark, PROFILES, PRICES)
    late_batch = bronze(spark, LATE_PROFILES, LATE_PRICES)
    build_warehouse(initial_batch, database)
    rows_before = collect_rows(database.read(FCT_DAILY_PRICES))

    def run_update():
        incremental.upsert_profiles(database, late_batch.overview)
        return incremental.refresh_fact(database, late_batch)

    attempts = next(n for n in count(1) if not interrupt(run_update, at_publish=n))
    folders = database.folders(FCT_DAILY_PRICES)
    assert (
        attempts == 3
        and run_update().isEmpty()
        and database.folders(FCT_DAILY_PRICES) == folders
    )
    for name, rebuilt_df in build_all_models(initial_batch.union(late_batch)).items():
        assert collect_rows(database.read(MODELS[name])) == collect_rows(rebuilt_df)
    change_feed_rows = collect_rows(
        database.read(incremental.FACT_CHANGE_FEED), *FCT_DAILY_PRICES.columns
    )
    assert (
        change_feed_rows == collect_rows(database.read(FCT_DAILY_PRICES)) - rows_before
    )
    assert [database.read(quarantine).count() for quarantine in QUARANTINE_TABLES] == [
        1,
        2,
        1,
    ]


def test_interrupted_refresh_does_not_affect_next_batch(spark, database, interrupt):
    initial_batch = bronze(spark, PROFILES, PRICES)
    aborted_batch = bronze(spark, LATE_PROFILES, LATE_PRICES)
    next_batch = bronze(
        spark,
        prices=[
            price_row(
                "BBB", format_timestamp("2024-04-02"), series({DAYS[0]: bar("5")})
            )
        ],
    )
    build_warehouse(initial_batch, database)
    assert interrupt(lambda: incremental.refresh_fact(database, aborted_batch))
    assert not interrupt(
        lambda: incremental.refresh_fact(database, next_batch), at_publish=2
    )
    for name, rebuilt_df in build_all_models(initial_batch.union(next_batch)).items():
        assert collect_rows(database.read(MODELS[name])) == collect_rows(rebuilt_df)
    assert collect_rows(
        database.read(incremental.FACT_CHANGE_FEED), "symbol", "close_price"
    ) == {("BBB", 5): 1}


def test_fact_is_stale_after_standalone_upstream_upsert(spark, database):
    initial_batch = bronze(spark, PROFILES, PRICES)
    late_batch = bronze(spark, prices=LATE_PRICES[:2])
    build_warehouse(initial_batch, database)
    incremental.upsert_prices(database, late_batch.time_series_daily)
    with pytest.raises(incremental.NeedsFullBuildError):
        incremental.refresh_fact(database, bronze(spark))
    assert (
        build_warehouse(initial_batch, database, resume=True)[
            FCT_DAILY_PRICES.name
        ].action
        == "built"
    )
    assert collect_rows(database.read(FCT_DAILY_PRICES)) == collect_rows(
        build_all_models(initial_batch.union(late_batch))[FCT_DAILY_PRICES.name]
    )


def test_incremental_update_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, folders_read
):
    database = Database(spark, str(tmp_path), buckets=8)
    symbols = [f"S{n}" for n in range(40)]
    bars = series({day: bar("1") for day in ("2023-06-01", "2024-03-15")})
    prices = [
        price_row(symbol, format_timestamp("2024-04-01"), bars) for symbol in symbols
    ]
    build_warehouse(
        bronze(
            spark,
            [
                overview_row(symbol, format_timestamp("2024-01-10"))
                for symbol in symbols
            ],
            prices,
        ),
        database,
    )

    def list_published_folders() -> set[str]:
        return {
            folder
            for table in database.tables().values()
            for folder in database.folders(table)
        }

    def run_update(symbol: str) -> tuple[set[str], set[str], set[str]]:
        """Refresh with a single-bar pull and return the folders (existing ones read, replaced, added)."""
        folders_before = list_published_folders()
        pull = price_row(
            symbol, format_timestamp("2024-04-02"), series({"2024-03-15": bar("2")})
        )
        folders_read.clear()
        incremental.refresh_fact(database, bronze(spark, prices=[pull]))
        return (
            folders_read & folders_before,
            folders_before - list_published_folders(),
            list_published_folders() - folders_before,
        )

    scanned, replaced, _ = run_update("S1")
    assert len({folder.partition("/bucket=")[2] for folder in scanned}) == 1
    assert (
        len(scanned) == 3
        and len(replaced) == 2
        and not any("=2023-" in folder for folder in scanned)
    )
    assert run_update("S1")[1:] == (set(), set())
    _, replaced, added = run_update("NEW")
    assert not replaced and [
        spark.read.parquet(database.folder / folder).count() for folder in added
    ] == [1, 1, 1]


def test_incremental_update_inherits_lenient_casting_from_build(spark, database):
    build_warehouse(
        bronze(spark, LATE_PROFILES[2:3], PRICES[:1]), database, lenient=True
    )
    pull = price_row(
        "AAA",
        format_timestamp("2024-05-02"),
        series({"2024-05-01": bar("2", volume="N/A")}),
    )
    changed_df = incremental.refresh_fact(database, bronze(spark, prices=[pull]))
    assert collect_rows(
        changed_df, "close_price", "volume", "sector", "market_cap"
    ) == {(2, None, "RETAIL", None): 1}


def test_out_of_order_batches_with_narrow_time_ranges_match_rebuild(spark, database):
    edge_case_tables = generate_edge_case_tables()
    profiles = sorted(
        edge_case_tables["bronze_overview"],
        key=lambda row: (row[0] or "").replace("-", ""),
    )
    cumulative_bronze = bronze(spark)
    for step, batch_index in enumerate((1, 3, 2, 0)):
        prices = (
            edge_case_tables["bronze_time_series_daily"]
            if step == 0
            else LATE_PRICES[step - 1 : step]
        )
        batch = bronze(
            spark, profiles[batch_index * 98 : (batch_index + 1) * 98], prices
        )
        incremental.refresh_fact(database, batch)
        cumulative_bronze = cumulative_bronze.union(batch)
        rebuilt_models = build_all_models(cumulative_bronze)
        for model in (tables.DIM_COMPANY, FCT_DAILY_PRICES):
            assert collect_rows(database.read(model)) == collect_rows(
                rebuilt_models[model.name]
            )


def test_backfill_updates_date_range_without_rewriting_other_months(
    spark, database, interrupt
):
    initial_batch = bronze(spark, PROFILES, PRICES)
    full_bronze = initial_batch.union(bronze(spark, LATE_PROFILES, LATE_PRICES))
    original_df = database.save(
        FCT_DAILY_PRICES, build_all_models(initial_batch)[FCT_DAILY_PRICES.name]
    )
    folders = set(database.folders(FCT_DAILY_PRICES))

    def run_backfill():
        backfill_fact(database, full_bronze, date(2024, 2, 15), date(2024, 3, 31))

    assert interrupt(run_backfill)
    run_backfill()
    run_backfill()
    rebuilt_df = build_all_models(full_bronze)[FCT_DAILY_PRICES.name]
    expected_df = original_df.filter("price_date < '2024-02-15'").union(
        rebuilt_df.filter("price_date >= '2024-02-15'")
    )
    assert collect_rows(database.read(FCT_DAILY_PRICES)) == collect_rows(expected_df)
    unchanged_folders = folders.intersection(database.folders(FCT_DAILY_PRICES))
    assert (
        unchanged_folders
        == {folder for folder in folders if "/month=2024-01-01/" in folder}
        != set()
    )


def test_restarted_refresh_appends_to_bronze_but_produces_same_fact(
    spark, database, tmp_path, interrupt
):
    timestamp = datetime(2024, 4, 1)
    bars = series({day: bar("1") for day in DAYS})
    response_rows = [
        response_row(1, timestamp),
        response_row(2, timestamp, body=bars, function="TIME_SERIES_DAILY"),
    ]
    responses_df = table(spark, "api_responses", response_rows)

    def run_refresh():
        return refresh_warehouse(
            responses_df, str(tmp_path / "raw"), database, database
        )

    assert all(interrupt(run_refresh, at_publish=stage) for stage in (1, 2, 3))
    assert run_refresh()[FCT_DAILY_PRICES.name].status == "pass"
    assert database.read(BRONZE_PRICES).count() == 2
    assert collect_rows(database.read(FCT_DAILY_PRICES), "symbol", "sector") == {
        ("AAA", "RETAIL"): 4
    }
