"""Incremental tests for the streaming jobs: late data, restarts and replayed micro-batches."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotelake.ingest.bronze import BRONZE_OVERVIEW, FILE_QUARANTINE, load_bronze
from quotelake.ingest.responses import deduplicate_requests
from quotelake.models.tables import DIM_COMPANY, DIM_COMPANY_QUARANTINE
from quotelake.sources import upkeep
from quotelake.sources.database import Database
from quotelake.sources.inputs import SCHEMAS, Bronze
from quotelake.sources.raw_folder import read_raw_folder
from quotelake.sources.scratch import materialize
from quotelake.streaming import requests, silences, warehouse
from quotelake.streaming.runner import read_stream
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    make_arrow_table,
    overview_row,
    profile,
    raw_file,
    response_row,
    format_timestamp,
    table,
    write_raw_folder,
)
from tests.comparing import collect_rows

START = datetime(2024, 3, 9, 23, 55)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


@pytest.fixture
def arrive(spark, database, tmp_path):
    """Append rows to a source table and run a job from its checkpoint until all available data is processed."""
    file_ids = count()

    def run(job, table_name: str, rows) -> None:
        source_dir = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(SCHEMAS[table_name], rows),
                source_dir / f"{next(file_ids)}.parquet",
            )
        stream = read_stream(spark, str(tmp_path), table_name)
        job(stream, Database(spark, database.folder.location)).awaitTermination()

    return run


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Run a stream that fails between publishing a batch and committing its checkpoint, forcing a replay on restart."""

    def run(run_stream) -> None:
        original_publish = Database.publish

        def publish_then_fail(*args, **kwargs):
            original_publish(*args, **kwargs)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Database, "publish", publish_then_fail)
            run_stream()

    return run


def test_raw_files_are_ingested_exactly_once_regardless_of_age(
    spark, database, tmp_path: Path, crash_after_publishing
):
    def ingest():
        warehouse.watch_raw_folder(str(tmp_path / "raw"), database).awaitTermination()

    pull = overview_row("AAA", "20240101T000000Z")
    ingest()
    write_raw_folder(
        tmp_path / "raw",
        [raw_file(pull), ("overview/cut.json", None, '{"cut off for the test')],
    )
    crash_after_publishing(ingest)
    write_raw_folder(
        tmp_path / "raw",
        [
            raw_file(pull, "overview/copy.json"),
            raw_file(pull, "overview/old/ignored.json"),
        ],
    )
    os.utime(tmp_path / "raw/overview/copy.json", (0, 86400))
    ingest()
    ingest()
    assert collect_rows(database.read(BRONZE_OVERVIEW), "symbol") == {("AAA",): 2}
    assert collect_rows(database.read(FILE_QUARANTINE), "path") == {
        ("overview/cut.json",): 1
    }


def test_streaming_and_batch_loads_ingest_the_same_files(spark, database, tmp_path):
    pull = overview_row("AAA", "20240101T000000Z")
    files = [
        raw_file(pull, f"overview/{name}.json")
        for name in ("A", "_X", ".Y", "BRK%2FB", "sub/folder")
    ]
    raw_dir = write_raw_folder(
        tmp_path / "raw", [*files, ("overview/empty.json", None, "")]
    )
    batch_db = Database.scratch(spark)
    warehouse.watch_raw_folder(raw_dir, database).awaitTermination()
    load_bronze(batch_db, read_raw_folder(spark, raw_dir))
    for target, expected_count in ((BRONZE_OVERVIEW, 4), (FILE_QUARANTINE, 1)):
        assert (
            collect_rows(database.read(target)) == collect_rows(batch_db.read(target))
            and batch_db.read(target).count() == expected_count
        )

    write_raw_folder(tmp_path / "raw", [raw_file(pull, "overview/empty.json")])
    warehouse.watch_raw_folder(raw_dir, database).awaitTermination()
    assert database.read(BRONZE_OVERVIEW).count() == 5


@pytest.mark.parametrize(
    "job",
    [requests.monitor_outcomes, requests.track_fetch_runs, requests.track_pull_pairs],
)
def test_late_batch_reads_only_affected_day_partitions(arrive, folders_read, job):
    def make_response(day: int, request_id: int) -> tuple:
        return response_row(
            request_id,
            datetime(2024, 3, day, 12, request_id),
            function="TIME_SERIES_DAILY",
        )

    arrive(
        job,
        "api_responses",
        [make_response(1, 1), make_response(5, 2), make_response(9, 3)],
    )
    folders_read.clear()
    arrive(job, "api_responses", [make_response(5, 4)])
    assert folders_read and all("/day=2024-03-05" in folder for folder in folders_read)


def test_late_pulls_split_shift_and_remove_scd2_versions(
    database, arrive, crash_after_publishing
):
    def ingest_and_get_versions(*sectors_by_minute):
        rows = [
            overview_row("A", format_timestamp(at(minute)), profile("A", Sector=sector))
            for minute, sector in sectors_by_minute
        ]
        arrive(
            warehouse.maintain_company_history,
            "bronze_overview",
            [*rows, overview_row("A", "unreadable")],
        )
        return sorted(
            collect_rows(
                database.read(DIM_COMPANY), "dbt_valid_from", "sector", "is_current"
            ).elements()
        )

    assert ingest_and_get_versions((10, "X"), (30, "X")) == [(at(10), "X", True)]
    crash_after_publishing(lambda: ingest_and_get_versions((20, "B")))
    assert ingest_and_get_versions((0, "X")) == [
        (at(0), "X", False),
        (at(20), "B", False),
        (at(30), "X", True),
    ]
    assert ingest_and_get_versions((20, "X")) == [(at(0), "X", True)]
    assert database.read(DIM_COMPANY_QUARANTINE).count() == 1


def test_micro_batch_cleans_up_only_its_own_scratch_files(spark, arrive):
    existing_df = materialize(spark.range(3))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    for minute in (1, 0):
        arrive(
            warehouse.maintain_company_history,
            "bronze_overview",
            [overview_row("A", format_timestamp(at(minute)))],
        )
    assert set(checkpoint_dir.iterdir()) == paths_before and existing_df.count() == 3


def test_requests_are_deduplicated_across_batches_and_crashes(
    database, arrive, crash_after_publishing
):
    first = response_row(1, at(0), body="{}")
    second = response_row(2, at(1), body='["é"]')
    arrive(requests.monitor_outcomes, "api_responses", [first, first])
    crash_after_publishing(
        lambda: arrive(requests.monitor_outcomes, "api_responses", [first, second])
    )
    arrive(requests.monitor_outcomes, "api_responses", [second])
    assert collect_rows(database.read(requests.HOURLY_OUTCOMES)) == {
        (datetime(2024, 3, 9, 23), "OVERVIEW", "ok", 2, 8): 1
    }


def test_stream_compaction_preserves_deduplication_state(database, arrive, monkeypatch):
    monkeypatch.setattr(upkeep, "MERGE_FAN_IN", 3)
    next_day_row = response_row(9, at(60))
    folder_counts = []
    for request_id in range(4):
        arrive(
            requests.monitor_outcomes,
            "api_responses",
            [next_day_row, response_row(0, at(0)), response_row(request_id, at(0))],
        )
        folder_counts.append(len(database.folders(requests.COUNTED_REQUESTS)))
    assert folder_counts == [2, 3, 2, 3]
    assert collect_rows(database.read(requests.HOURLY_OUTCOMES), "requests") == {
        (4,): 1,
        (1,): 1,
    }


def test_late_request_merges_two_fetch_runs_across_midnight(
    database, arrive, crash_after_publishing
):
    initial_rows = [
        response_row(1, at(-5)),
        response_row(2, at(0)),
        response_row(3, at(10), "BBB", status=503),
        response_row(4, at(15)),
    ]
    arrive(
        requests.track_fetch_runs,
        "api_responses",
        [*initial_rows, response_row(5, at(20.01))],
    )
    assert database.read(requests.FETCH_RUNS).count() == 3
    crash_after_publishing(
        lambda: arrive(
            requests.track_fetch_runs, "api_responses", [response_row(6, at(5))]
        )
    )
    arrive(requests.track_fetch_runs, "api_responses", [])
    expected_runs = Counter(
        [(1, at(-5), at(15), 5, 2, 1), (1, at(20.01), at(20.01), 1, 1, 0)]
    )
    assert collect_rows(database.read(requests.FETCH_RUNS)) == expected_runs


def test_late_overview_request_replaces_previous_match(database, arrive):
    def ingest_and_get_pairs(*rows):
        arrive(requests.track_pull_pairs, "api_responses", rows)
        return collect_rows(
            database.read(requests.PULL_PAIRS),
            "price_request_id",
            "overview_request_id",
        )

    price_response = response_row(1, at(4.5), function="TIME_SERIES_DAILY")
    assert ingest_and_get_pairs(price_response, response_row(2, at(4.4))) == {
        (1, None): 1
    }
    assert ingest_and_get_pairs(response_row(3, at(5.5))) == {(1, 3): 1}
    assert ingest_and_get_pairs(response_row(4, at(4.5)), price_response) == {(1, 4): 1}
    assert ingest_and_get_pairs(
        response_row(5, at(5.2)), response_row(6, at(5.3), function="TIME_SERIES_DAILY")
    ) == {(1, 4): 1, (6, 3): 1}


@pytest.mark.parametrize(
    ("job", "stored", "in_one_go"),
    [
        (requests.track_fetch_runs, requests.FETCH_RUNS, requests.fetch_runs),
        (
            requests.track_pull_pairs,
            requests.PULL_PAIRS,
            lambda df: requests.pull_pairs(df.filter("outcome = 'ok'")),
        ),
    ],
)
def test_out_of_order_micro_batches_match_batch_result(
    spark, database, arrive, job, stored, in_one_go
):
    responses = sorted(
        generate_edge_case_tables()["api_responses"], key=lambda row: row[2]
    )
    for batch_index in (2, 0, 3, 1):
        arrive(
            job, "api_responses", responses[batch_index * 61 : (batch_index + 1) * 61]
        )
    assert collect_rows(database.read(stored)) == collect_rows(
        in_one_go(deduplicate_requests(table(spark, "api_responses", responses)))
    )


def test_late_pull_splits_or_removes_feed_gap(database, arrive):
    def track_gaps(overview_df, target_db):
        return silences.track_feed_gaps(
            Bronze(overview_df, overview_df.filter("false")).stacked(), target_db
        )

    def ingest_and_get_gaps(*symbol_days):
        arrive(
            track_gaps,
            "bronze_overview",
            [
                overview_row(symbol, format_timestamp(datetime(2024, 3, day)))
                for symbol, day in symbol_days
            ],
        )
        gaps = silences.get_feed_gaps(database).collect()
        return {
            (
                row.symbol,
                row.silent_from.day,
                row.silent_until.day,
                row.is_open,
                row.severity,
            )
            for row in gaps
        }

    assert ingest_and_get_gaps(("A", 1), ("A", 10), ("B", 7)) == {
        ("A", 1, 10, False, "error"),
        ("B", 7, 10, True, "warn"),
    }
    assert ingest_and_get_gaps(("A", 3), ("A", 3), ("B", 8)) == {
        ("A", 3, 10, False, "warn")
    }
