"""Tests that incremental updates shuffle little beyond the affected rows and match a full rebuild."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from quotelake.models.companies import build_company_dimension, parse_overview_pulls
from quotelake.models.fact import build_daily_fact
from quotelake.models.prices import stage_prices
from quotelake.models.tables import FCT_DAILY_PRICES, STG_DAILY_PRICES
from quotelake.plans import build, incremental, queries
from quotelake.plans.merge import write_upsert
from quotelake.sources.database import Database
from quotelake.sources.inputs import BRONZE_SCHEMA
from quotelake.sources.scratch import materialize
from quotelake.sources.tables import Partitioning, Table
from quotelake.streaming.runner import read_stream
from quotelake.streaming.warehouse import STREAMED_FACT, maintain_fact
from tests.builders import (
    make_arrow_table,
    bar,
    bronze,
    make_df,
    overview_row,
    price_row,
    raw_file,
    series,
    format_timestamp,
    write_tables,
)
from tests.comparing import collect_rows

SYMBOLS = [None, *(f"S{n}" for n in range(19))]
DAYS = [date(2024, 1, 1) + timedelta(days=n) for n in range(180)]
BAR_COUNT = len(SYMBOLS) * len(DAYS)
PROFILES = [
    overview_row(symbol, format_timestamp("2024-02-10")) for symbol in SYMBOLS[2:]
]
PRICES = [
    price_row(
        symbol, format_timestamp("2024-07-01"), series({day: bar("1") for day in DAYS})
    )
    for symbol in SYMBOLS
]
NEW_PRICES = [
    price_row(
        "S1",
        format_timestamp("2024-07-02"),
        series({DAYS[0]: bar("2"), DAYS[-1]: bar("1"), "2024-07-01": bar("2")}),
    ),
    price_row("S2", format_timestamp("2024-06-30"), series({DAYS[0]: bar("3")})),
    price_row(
        None,
        format_timestamp("2024-07-01"),
        series({DAYS[-2]: bar("0.5"), DAYS[-1]: bar("1.000000001")}),
    ),
]


@pytest.fixture
def one_bucket(spark, tmp_path) -> Database:
    return Database(spark, str(tmp_path / "database"), buckets=1)


def test_micro_batch_does_not_shuffle_unaffected_bars(
    spark, one_bucket, tmp_path, rows_shuffled
):
    dimension_df = materialize(
        build_company_dimension(bronze(spark, PROFILES).overview)
    )
    (source_dir := tmp_path / "bronze_time_series_daily.parquet").mkdir()
    for batch_index, pulls in enumerate((PRICES, NEW_PRICES)):
        pq.write_table(
            make_arrow_table(BRONZE_SCHEMA, pulls),
            source_dir / f"{batch_index}.parquet",
        )
        rows_shuffled.clear()
        maintain_fact(
            read_stream(spark, str(tmp_path), source_dir.stem), dimension_df, one_bucket
        ).awaitTermination()
    assert 0 < sum(rows_shuffled) < BAR_COUNT / 10
    expected_df = build_daily_fact(bronze(spark, PROFILES, PRICES + NEW_PRICES))
    assert collect_rows(
        one_bucket.read(STREAMED_FACT), *FCT_DAILY_PRICES.columns
    ) == collect_rows(expected_df)


def test_fact_is_fully_shuffled_once_on_write_and_not_on_refresh(
    spark, one_bucket, rows_shuffled
):
    initial_bronze = bronze(spark, PROFILES, PRICES)
    new_bronze = bronze(spark, prices=NEW_PRICES[2:])
    one_bucket.save(STG_DAILY_PRICES, stage_prices(initial_bronze.time_series_daily))
    one_bucket.publish(
        *build.write_dimension(
            one_bucket, materialize(parse_overview_pulls(initial_bronze.overview))
        )
    )
    rows_shuffled.clear()
    one_bucket.publish(*build.write_fact(one_bucket))
    assert BAR_COUNT <= sum(rows_shuffled) < 1.2 * BAR_COUNT
    rows_shuffled.clear()
    changes_df = incremental.refresh_fact(one_bucket, new_bronze)
    assert 0 < sum(rows_shuffled) < BAR_COUNT / 10
    assert collect_rows(changes_df, "symbol", "price_date", "action") == {
        (None, DAYS[-1], "updated"): 1
    }
    assert collect_rows(one_bucket.read(FCT_DAILY_PRICES)) == collect_rows(
        build_daily_fact(initial_bronze.union(new_bronze))
    )


def test_upsert_report_uses_single_shuffle_by_symbol(
    spark, tmp_path, rows_shuffled, capsys
):
    inputs = write_tables(
        tmp_path,
        bronze_time_series_daily=PRICES,
        raw_files=list(map(raw_file, NEW_PRICES)),
    )
    report_df = queries.stg_daily_prices_upsert(spark, inputs)
    assert sum(rows_shuffled) < 2.1 * BAR_COUNT
    action_counts = Counter(row.action for row in report_df.collect())
    assert action_counts == {
        "inserted": 1,
        "restated": 2,
        "refreshed": 1,
        "unchanged": BAR_COUNT - 3,
    }
    report_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and re.search(
        r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan
    )


def test_repeated_upserts_keep_partition_file_count_bounded(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "100")
    database = Database(session, str(tmp_path), buckets=1)
    visits = Table(
        "visits",
        "id int, at timestamp_ntz",
        key=("id",),
        partitions=(Partitioning.by_hash("id"),),
    )
    database.save(
        visits,
        make_df(session, visits.schema, [(n, datetime(2024, 1, 1)) for n in range(9)]),
    )
    for n in range(6):
        update_df = make_df(session, visits.schema, [(n, datetime(2024, 1, 2))])
        database.publish(write_upsert(database, visits, update_df, "at", []))
        assert len(database.read(visits).inputFiles()) <= 5
    assert collect_rows(database.read(visits)) == {
        (n, datetime(2024, 1, 2 if n < 6 else 1)): 1 for n in range(9)
    }
