"""Data quality checks and audits on a folder of input tables. Reports are saved to ``database`` or scratch space."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.models.fact import build_all_models
from quotelake.models.prices import get_staged_keys
from quotelake.models.readers import read_bars, read_fact, read_prices, read_pulls
from quotelake.operators.profile import profile_columns
from quotelake.quality import freshness, payloads, prices, quota, rules, suite
from quotelake.sources.database import Database
from quotelake.sources.inputs import (
    read_bronze,
    read_bronze_payloads,
    read_payloads,
    read_table,
)

_FRESHNESS_CHECK_TIMES = (
    datetime(2024, 12, 22),
    datetime(2024, 12, 25),
    datetime(2025, 1, 1),
)


def model_checks(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Report the failure count, severity and status of every built-in check on the four models."""
    report = suite.check_models(build_all_models(read_bronze_payloads(spark, data_dir)))
    return (database or Database.scratch(spark)).save(suite.CHECK_REPORT, report)


def check_failure_rows(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Report the model rows that fail row-level checks."""
    failing_rows = suite.rows_behind_failures(
        build_all_models(read_bronze_payloads(spark, data_dir))
    )
    return (database or Database.scratch(spark)).save(
        "check_failure_rows", failing_rows
    )


def declared_rule_checks(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Report the failure count and status of every rule in the ``check_rules`` table."""
    models = build_all_models(read_bronze_payloads(spark, data_dir))
    report = rules.run_rules(read_table(spark, data_dir, "check_rules"), models)
    return (database or Database.scratch(spark)).save(rules.RULE_REPORT, report)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: Sequence[datetime] = _FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Report the age and freshness status of both bronze tables at each ``as_of`` timestamp."""
    return freshness.check_table_freshness(read_bronze(spark, data_dir), as_of)


def watchlist_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = _FRESHNESS_CHECK_TIMES[0]
) -> DataFrame:
    """Report the last usable pull and freshness status of every watchlist symbol in both bronze tables."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return freshness.check_symbol_freshness(
        watchlist, read_bronze_payloads(spark, data_dir), as_of
    )


def ingest_stamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze ingestion timestamp to UTC and classify its format as compact, ISO or unparseable."""
    return payloads.profile_timestamp_formats(read_bronze(spark, data_dir))


def cast_rejects(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Report every payload value that fails strict type casting."""
    invalid_values = payloads.find_invalid_values(read_bronze_payloads(spark, data_dir))
    return (database or Database.scratch(spark)).save(
        "quarantined_values", invalid_values
    )


def unusable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payloads the models skip: vendor notices, empty responses, malformed JSON and unexpected schemas."""
    return payloads.count_unusable_payloads(read_bronze_payloads(spark, data_dir))


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level payload keys and types over time to detect vendor schema drift."""
    return payloads.profile_schema_drift(read_bronze_payloads(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps in each symbol's price history as date ranges to backfill."""
    return prices.find_history_gaps(
        get_staged_keys(read_bars(spark, data_dir)),
        read_table(spark, data_dir, "trading_days"),
    )


def bar_consistency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged bars whose values are inconsistent with each other or with the trading calendar."""
    return prices.find_rule_violations(
        read_prices(spark, data_dir), read_table(spark, data_dir, "trading_days")
    )


def bar_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between each day's market close and the first pull of its bars."""
    return prices.compute_arrival_delays(
        read_bars(spark, data_dir), read_table(spark, data_dir, "trading_days")
    )


def point_in_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's matched, back-extended and unmatched company lookups in the fact table."""
    return prices.compute_company_coverage(
        get_staged_keys(read_bars(spark, data_dir)), read_pulls(spark, data_dir)
    )


def request_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's daily requests with the vendor's rate limits."""
    return quota.compute_quota_usage(read_payloads(spark, data_dir, "api_responses"))


def due_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = _FRESHNESS_CHECK_TIMES[0]
) -> DataFrame:
    """Build the fetch job's request schedule for refreshing all stale data within each account's quota."""
    return quota.schedule_due_requests(
        read_table(spark, data_dir, "watchlist"),
        read_bronze_payloads(spark, data_dir),
        as_of,
    )


def bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each symbol's delivered bars with its staged, superseded and quarantined counts."""
    return payloads.reconcile_bars(read_bars(spark, data_dir))


def symbol_ticker_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requested symbols for which the vendor returned a different ticker, and when it did so."""
    return payloads.find_mismatched_tickers(read_pulls(spark, data_dir))


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and value range of every fact table column."""
    return profile_columns(read_fact(spark, data_dir))
