"""Batch wrappers for the streaming jobs: each replays its input in several batches and returns the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.ingest.bronze import read_stored_bronze
from quotelake.models.readers import read_dimension
from quotelake.models.tables import DIM_COMPANY, FCT_DAILY_PRICES, STG_OVERVIEW
from quotelake.sources.database import Database
from quotelake.sources.inputs import BRONZE_NAMES, read_payloads, read_table
from quotelake.sources.scratch import materialize
from quotelake.streaming import requests, silences, warehouse
from quotelake.streaming.jobs import STREAMING_JOBS
from quotelake.streaming.runner import replay


def stream_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw files into bronze and return the union of both bronze tables."""
    return read_stored_bronze(
        _replay_job(spark, data_dir, "raw_files", "files")
    ).stacked()


def stream_latest_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile per ticker, built from a stream of profile pulls."""
    return _replay_job(spark, data_dir, "bronze_overview", "profiles").read(
        STG_OVERVIEW
    )


def stream_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company dimension, built from a stream of profile pulls."""
    return _replay_job(spark, data_dir, "bronze_overview", "history").read(DIM_COMPANY)


def stream_fct_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily prices fact table, built from a stream of price pulls."""
    dimension_df = materialize(read_dimension(spark, data_dir))
    database = _replay_job(
        spark, data_dir, "bronze_time_series_daily", "fact", dimension=dimension_df
    )
    return database.read(warehouse.STREAMED_FACT).select(*FCT_DAILY_PRICES.columns)


def stream_hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request and byte counts per hour, function and outcome."""
    return _replay_job(spark, data_dir, "api_responses", "outcomes").read(
        requests.HOURLY_OUTCOMES
    )


def stream_fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's fetch runs with their time ranges and failure counts."""
    return _replay_job(spark, data_dir, "api_responses", "runs").read(
        requests.FETCH_RUNS
    )


def stream_pull_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful price pull with the profile pull that followed it, if any."""
    return _replay_job(spark, data_dir, "api_responses", "pairs").read(
        requests.PULL_PAIRS
    )


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gap in a symbol's pulls that exceeds the warning threshold."""
    database = Database.scratch(spark, sized_for=data_dir)
    table_names = [f"bronze_{name}" for name in BRONZE_NAMES]
    inputs = {
        name: read_table(spark, data_dir, name).drop("raw_json") for name in table_names
    }
    replay(
        spark, inputs, lambda input_dir: STREAMING_JOBS["silences"](input_dir, database)
    )
    return silences.get_feed_gaps(database)


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_name: str,
    **options: DataFrame,
) -> Database:
    database = Database.scratch(spark, sized_for=data_dir)
    inputs = {table_name: read_payloads(spark, data_dir, table_name)}
    replay(
        spark,
        inputs,
        lambda input_dir: STREAMING_JOBS[job_name](input_dir, database, **options),
    )
    return database
