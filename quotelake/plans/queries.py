"""Trial runs of the build and refresh jobs. Each runs in a scratch database and returns its output.

The incremental jobs first build a model from bronze, then apply the pulls from the ``raw_files`` table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quotelake.ingest.bronze import copy_bronze
from quotelake.models import companies
from quotelake.models.fact import build_daily_fact
from quotelake.models.prices import BAR_VALUE_COLUMNS
from quotelake.models.readers import read_prices, read_pulls
from quotelake.models.tables import (
    DIM_COMPANY,
    FCT_DAILY_PRICES,
    STG_DAILY_PRICES,
    STG_OVERVIEW,
)
from quotelake.operators.changes import compare_rows
from quotelake.plans import build, incremental
from quotelake.plans.backfill import backfill_fact
from quotelake.plans.refresh import refresh_warehouse
from quotelake.session import run_concurrently
from quotelake.sources.database import Database
from quotelake.sources.inputs import (
    OVERVIEW,
    TIME_SERIES_DAILY,
    Bronze,
    read_bronze_payloads,
    read_payloads,
)
from quotelake.sources.scratch import materialize


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return each model's status, row count and failed check counts."""
    target = Database.scratch(spark, "warehouse", sized_for=data_dir)
    build.build_warehouse(read_bronze_payloads(spark, data_dir), target)
    return target.read(build.BUILD_RUNS).select(
        "model", "status", "row_count", "error_checks", "warn_checks"
    )


def warehouse_build_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with warnings as errors, resume from persisted state only, and return the results of both runs."""
    bronze = read_bronze_payloads(spark, data_dir)
    target = Database.scratch(spark, sized_for=data_dir)
    build.build_warehouse(bronze, target, warnings_as_errors=True)
    reopened = Database(spark, target.folder.location)
    build.build_warehouse(bronze, reopened, resume=True)
    return reopened.read(build.BUILD_RUNS).select(
        "run", "model", "action", "status", "row_count"
    )


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on a copy of bronze and return the fact table, which is empty if the quality gate skipped it."""
    bronze, target = (Database.scratch(spark, sized_for=data_dir) for _ in range(2))
    copy_bronze(bronze, data_dir)
    responses, listed_files = (
        read_payloads(spark, data_dir, name) for name in ("api_responses", "raw_files")
    )
    refresh_warehouse(responses, bronze.folder / "raw", bronze, target, listed_files)
    return target.read(FCT_DAILY_PRICES)


def stg_overview_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profiles after an upsert, each marked as inserted, updated or unchanged."""
    database = Database.scratch(spark, sized_for=data_dir)
    before, new_pulls = run_concurrently(
        spark,
        lambda: database.save(
            STG_OVERVIEW, companies.get_latest_profiles(read_pulls(spark, data_dir))
        ),
        lambda: _ingest_new_pulls(database, data_dir, OVERVIEW),
    )
    incremental.upsert_profiles(database, new_pulls.overview)
    return compare_rows(before, database.read(STG_OVERVIEW), STG_OVERVIEW.key).drop(
        "previous"
    )


def stg_daily_prices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged bars after an upsert, each marked as inserted, restated, refreshed or unchanged."""
    database = Database.scratch(spark, sized_for=data_dir)
    before, new_pulls = run_concurrently(
        spark,
        lambda: database.save(STG_DAILY_PRICES, read_prices(spark, data_dir)),
        lambda: _ingest_new_pulls(database, data_dir, TIME_SERIES_DAILY),
    )
    incremental.upsert_prices(database, new_pulls.time_series_daily)
    same_values = " and ".join(
        f"{column} <=> previous.{column}" for column in BAR_VALUE_COLUMNS
    )
    action = expr(
        f"if(action = 'updated', if({same_values}, 'refreshed', 'restated'), action)"
    )
    diff = compare_rows(
        before, database.read(STG_DAILY_PRICES), STG_DAILY_PRICES.key, series=["symbol"]
    )
    return diff.withColumn("action", action).drop("previous")


def company_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare company versions before and after a merge, marking each as inserted, deleted, updated or unchanged."""
    database = Database.scratch(spark, sized_for=data_dir)
    before, new_pulls = run_concurrently(
        spark,
        lambda: _store_dimension(database, data_dir),
        lambda: _ingest_new_pulls(database, data_dir, OVERVIEW),
    )
    incremental.merge_company_history(database, new_pulls.overview)
    return compare_rows(before, database.read(DIM_COMPANY), DIM_COMPANY.key).drop(
        "previous"
    )


def fct_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows inserted or updated by an incremental refresh."""
    database = Database.scratch(spark, sized_for=data_dir)
    new_pulls, _, _ = run_concurrently(
        spark,
        lambda: _ingest_new_pulls(database, data_dir, OVERVIEW, TIME_SERIES_DAILY),
        lambda: database.save(STG_DAILY_PRICES, read_prices(spark, data_dir)),
        lambda: _store_dimension(database, data_dir),
    )
    database.publish(*build.write_fact(database))
    return incremental.refresh_fact(database, new_pulls)


def fct_month_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 6, 1),
    last_day: date = date(2024, 9, 30),
) -> DataFrame:
    """Backfill a date range with the new pulls and return the full fact table."""
    database = Database.scratch(spark, sized_for=data_dir)
    bronze = read_bronze_payloads(spark, data_dir)
    _, new_pulls = run_concurrently(
        spark,
        lambda: database.publish(
            database.write(FCT_DAILY_PRICES, build_daily_fact(bronze))
        ),
        lambda: _ingest_new_pulls(database, data_dir, OVERVIEW, TIME_SERIES_DAILY),
    )
    backfill_fact(database, bronze.union(new_pulls), first_day, last_day)
    return database.read(FCT_DAILY_PRICES)


def _ingest_new_pulls(database: Database, data_dir: str, *folders: str) -> Bronze:
    return incremental.ingest_new_files(
        database, read_payloads(database.spark, data_dir, "raw_files"), folders
    )


def _store_dimension(database: Database, data_dir: str) -> DataFrame:
    database.publish(
        *build.write_dimension(
            database, materialize(read_pulls(database.spark, data_dir))
        )
    )
    return database.read(DIM_COMPANY)
