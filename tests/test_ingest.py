"""Tests for raw landing, bronze loading and bronze maintenance on a real filesystem. Malformed files are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from quotelake.ingest import bronze, retention
from quotelake.ingest.envelopes import parse_envelopes, validate_files
from quotelake.ingest.queries import bronze_reload
from quotelake.ingest.responses import RESPONSE_QUARANTINE, land_responses
from quotelake.models.prices import stage_prices
from quotelake.sources.inputs import read_table
from quotelake.sources.raw_folder import read_raw_folder
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    bar,
    overview_row,
    price_row,
    raw_file,
    response_row,
    series,
    table,
    write_raw_folder,
    write_tables,
)
from tests.comparing import assert_same_table, collect_rows, run_sql
from tests.sql_statements import build_statement

MODIFIED_AT = datetime(2024, 5, 6, 7, 8, 9)
PROFILE_FILE = raw_file(overview_row("AAA", "20240101T000000Z"))
PRICE_FILE = raw_file(
    price_row("AAA", "20240101T000000Z", series({"2024-01-01": bar("5")}))
)
EMPTY_FILE = ("overview/empty.json", MODIFIED_AT, "")


def counts(database) -> dict[str, int]:
    return dict(
        bronze.read_stored_bronze(database)
        .stacked()
        .groupBy("table_name")
        .count()
        .collect()
    )


def test_landing_writes_one_envelope_per_pull_and_is_idempotent(
    spark, database, tmp_path
):
    responses = [
        response_row(1, MODIFIED_AT, body={"Symbol": "early"}),
        response_row(
            2,
            MODIFIED_AT.replace(microsecond=5),
            body='{\n "Symbol": "Zoë", "PERatio": 1.50}',
        ),
        response_row(3, MODIFIED_AT, "BBB", body={"Note": "too fast"}),
        response_row(4, MODIFIED_AT, "CCC", status=503),
    ]
    for _ in range(2):
        assert (
            land_responses(
                table(spark, "api_responses", responses * 2),
                str(tmp_path / "raw"),
                database,
            )
            == 1
        )
    (file,) = (path for path in (tmp_path / "raw").rglob("*") if path.is_file())
    assert file == tmp_path / "raw/overview/AAA_20240506T070809Z.json"
    assert json.loads(file.read_text()) == {
        "_ingested_at": "20240506T070809Z",
        "_source": "quote_feed",
        "_function": "OVERVIEW",
        "_symbol": "AAA",
        "data": {"Symbol": "Zoë", "PERatio": 1.5},
    }
    quarantined = collect_rows(
        database.read(RESPONSE_QUARANTINE), "request_id", "outcome", "message"
    )
    assert quarantined == Counter(
        [(3, "rate_limit", "too fast"), (4, "http_error", None)]
    )
    bronze.load_bronze(
        database, read_raw_folder(spark, str(tmp_path / "raw")), strict=True
    )
    assert (
        database.read(bronze.BRONZE_OVERVIEW).first().raw_json
        == '{"Symbol":"Zoë","PERatio":1.50}'
    )


def test_landing_handles_unsafe_symbols_and_functions_without_path_traversal(
    spark, database, tmp_path
):
    unsafe_names = [
        ("OVERVIEW", symbol)
        for symbol in ("../../x", "BRK/B", "_X", "a:b*?", "\0", "long" * 100)
    ]
    unsafe_names += [(function, "x") for function in ("..", "/etc", "")]
    responses = [
        response_row(n, MODIFIED_AT, symbol, function=function)
        for n, (function, symbol) in enumerate(unsafe_names)
    ]
    raw_folder = tmp_path / "deep/down/raw folder"
    land_responses(table(spark, "api_responses", responses), str(raw_folder), database)
    assert all(
        path.is_relative_to(raw_folder) for path in (tmp_path / "deep").rglob("*.json")
    )
    files_df = read_raw_folder(spark, str(raw_folder))
    assert collect_rows(parse_envelopes(files_df), "function", "symbol") == Counter(
        unsafe_names
    )
    bronze.load_bronze(database, files_df, strict=True)
    unloadable_df = database.read(RESPONSE_QUARANTINE).filter("outcome = 'unloadable'")
    assert collect_rows(
        database.read(bronze.BRONZE_OVERVIEW), "function", "symbol"
    ) == Counter(unsafe_names[2:-3])
    assert collect_rows(unloadable_df, "function", "symbol") == Counter(
        unsafe_names[:2] + unsafe_names[-3:]
    )


def test_read_raw_folder_matches_raw_files_table(spark, tmp_path):
    hidden_file = ("overview/_hidden.json", *PROFILE_FILE[1:])
    files = [
        file
        for file in [*generate_edge_case_tables()["raw_files"], EMPTY_FILE, hidden_file]
        if ":" not in file[0]
    ]
    folder_df = read_raw_folder(spark, write_raw_folder(tmp_path, files))
    listing_df = table(spark, "raw_files", files)
    assert collect_rows(validate_files(folder_df)) == collect_rows(
        validate_files(listing_df)
    )
    assert collect_rows(folder_df, "path", "content") == collect_rows(
        listing_df, "path", "content"
    )
    assert folder_df.filter("content = ''").count() > 0
    first_file = folder_df.filter("content != ''").first()
    modified_at = first_file.modified_at.replace(tzinfo=UTC).timestamp()
    assert modified_at == pytest.approx(
        (tmp_path / first_file.path).stat().st_mtime, abs=1
    )


def test_loading_missing_or_empty_folder_creates_tables_and_preserves_rows(
    spark, database, tmp_path
):
    (tmp_path / "empty").mkdir()
    bronze.load_bronze(database, read_raw_folder(spark, str(tmp_path / "missing")))
    assert all(map(database.has, bronze.BRONZE_TABLES))
    bronze.load_bronze(database, table(spark, "raw_files", [PROFILE_FILE]))
    assert not any(
        bronze.load_bronze(
            database, read_raw_folder(spark, str(tmp_path / "empty")), replace=True
        ).values()
    )
    assert counts(database) == {"overview": 1}


def test_append_keeps_duplicates_and_replace_skips_table_without_valid_files(
    spark, database
):
    for _ in range(2):
        load_counts = bronze.load_bronze(
            database, table(spark, "raw_files", [PROFILE_FILE, PRICE_FILE, EMPTY_FILE])
        )
    assert load_counts == {
        "overview": 1,
        "time_series_daily": 1,
        "quarantined_files": 1,
    }
    bronze.load_bronze(
        database, table(spark, "raw_files", [PRICE_FILE, EMPTY_FILE]), replace=True
    )
    assert counts(database) == {"overview": 2, "time_series_daily": 1}


def test_strict_load_aborts_before_writing(spark, database, tmp_path):
    files_df = read_raw_folder(
        spark, write_raw_folder(tmp_path / "raw", [PROFILE_FILE, EMPTY_FILE])
    )
    with pytest.raises(bronze.BadFileError, match="empty.json: malformed"):
        bronze.load_bronze(database, files_df, strict=True)
    assert database.folder.names() == []


def test_interrupted_incremental_load_ingests_each_pull_exactly_once(
    spark, database, interrupt
):
    files_df = table(
        spark,
        "raw_files",
        [
            PROFILE_FILE,
            ("overview/copy.json", *PROFILE_FILE[1:]),
            PRICE_FILE,
            EMPTY_FILE,
        ],
    )
    assert interrupt(lambda: bronze.load_new_pulls(database, files_df))
    assert [bronze.load_new_pulls(database, files_df) for _ in range(2)] == [1, 2]
    assert counts(database) == {"overview": 1, "time_series_daily": 1}
    outcomes = collect_rows(database.read(bronze.LOADED_FILES), "outcome")
    assert outcomes == {("appended",): 2, ("duplicate",): 1, ("quarantined",): 1}
    assert collect_rows(database.read(bronze.FILE_QUARANTINE), "path", "content") == {
        ("overview/empty.json", ""): 1
    }

    repaired_file = raw_file(
        overview_row("BBB", "20230101T000000Z"), "overview/empty.json"
    )
    bronze.load_new_pulls(database, table(spark, "raw_files", [repaired_file]))
    assert counts(database)["overview"] == 2


def test_maintenance_preserves_staged_prices_and_is_idempotent_and_atomic(
    spark, database, tmp_path, interrupt
):
    source_dir = write_tables(tmp_path / "tables", **generate_edge_case_tables())
    original_bytes = Path(source_dir, "bronze_time_series_daily.parquet").read_bytes()
    bronze.copy_bronze(database, source_dir)
    original_df = database.read(bronze.BRONZE_PRICES)

    for job in (
        retention.compact_bronze,
        lambda db: retention.archive_superseded(db, datetime(2024, 10, 1)),
    ):
        rows_before = collect_rows(database.read(bronze.BRONZE_PRICES))
        assert interrupt(lambda: job(database))
        assert collect_rows(database.read(bronze.BRONZE_PRICES)) == rows_before
        job(database)
        rows_after_first_run = collect_rows(database.read(bronze.BRONZE_PRICES))
        job(database)
        assert (
            rows_before
            != rows_after_first_run
            == collect_rows(database.read(bronze.BRONZE_PRICES))
        )

    retained_df = database.read(bronze.BRONZE_PRICES)
    assert all(
        "/pull_date=" in folder for folder in database.folders(bronze.BRONZE_PRICES)
    )
    assert collect_rows(retained_df) + collect_rows(
        database.read(retention.PRICE_ARCHIVE)
    ) == collect_rows(original_df.distinct())
    assert collect_rows(stage_prices(retained_df)) == collect_rows(
        stage_prices(original_df)
    )
    assert (
        Path(source_dir, "bronze_time_series_daily.parquet").read_bytes()
        == original_bytes
    )


def test_reload_from_raw_folder_matches_reload_from_raw_files_table(
    spark, data_dir, database, tmp_path
):
    raw_folder = write_raw_folder(
        tmp_path / "raw", read_table(spark, data_dir, "raw_files").collect()
    )
    reloaded_df = bronze_reload(spark, data_dir, raw_folder, database)
    assert_same_table(
        reloaded_df.toArrow(), run_sql(build_statement(bronze_reload), data_dir)
    )
