"""Model queries over a directory of input tables.

The four main models are also registered as temp views under their own names, with rejected rows in
``<name>_quarantine`` views. Given a ``database``, a model writes its quarantine table there. For the ``strict`` and
``lenient`` modes see :mod:`quotelake.models.screening`; to write the models themselves, :mod:`quotelake.plans.build`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.models import companies, fact, prices, revisions, tables
from quotelake.models.readers import read_pulls
from quotelake.models.screening import accepted, get_rejected_rows
from quotelake.sources.database import Database
from quotelake.sources.inputs import read_bronze_payloads, read_payloads
from quotelake.sources.scratch import materialize
from quotelake.sources.tables import Table


def stg_overview(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    lenient: bool = False,
    database: Database | None = None,
) -> DataFrame:
    """Return the latest typed company profile per ticker."""
    pulls = companies.parse_overview_pulls(
        read_payloads(spark, data_dir, "bronze_overview"), lenient=lenient
    )
    pulls = _quarantine_rejects(pulls, tables.STG_OVERVIEW_QUARANTINE, database)
    return _publish_model(
        companies.get_latest_profiles(pulls, strict), tables.STG_OVERVIEW
    )


def stg_daily_prices(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    lenient: bool = False,
    database: Database | None = None,
) -> DataFrame:
    """Return the latest typed bar per symbol and date."""
    bars = prices.parse_bars(
        read_payloads(spark, data_dir, "bronze_time_series_daily"), lenient
    )
    bars = _quarantine_rejects(bars, tables.STG_DAILY_PRICES_QUARANTINE, database)
    return _publish_model(
        prices.get_latest_bars(accepted(bars, strict)), tables.STG_DAILY_PRICES
    )


def dim_company_overview_scd2(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    lenient: bool = False,
    database: Database | None = None,
) -> DataFrame:
    """Return each ticker's SCD Type 2 versions with their validity intervals."""
    pulls = companies.parse_overview_pulls(
        read_payloads(spark, data_dir, "bronze_overview"), lenient=lenient
    )
    pulls = _quarantine_rejects(
        companies.require_pull_time(pulls), tables.DIM_COMPANY_QUARANTINE, database
    )
    return _publish_model(
        companies.build_company_scd2(companies.get_company_snapshots(pulls, strict)),
        tables.DIM_COMPANY,
    )


def fct_daily_prices(
    spark: SparkSession, data_dir: str, strict: bool = False, lenient: bool = False
) -> DataFrame:
    """Return every daily bar with the company attributes that were valid on its date."""
    fact_df = fact.build_daily_fact(
        read_bronze_payloads(spark, data_dir), strict=strict, lenient=lenient
    )
    return _publish_model(fact_df, tables.FCT_DAILY_PRICES)


def fct_as_known_at(
    spark: SparkSession, data_dir: str, known_at: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Rebuild the fact table as of ``known_at``, for audits and backtests without look-ahead bias."""
    return fact.build_daily_fact(
        fact.filter_bronze_as_of(read_bronze_payloads(spark, data_dir), known_at)
    )


def overview_pull_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pull used by the dimension, with a change flag and a version number."""
    return companies.number_company_versions(
        companies.get_company_snapshots(read_pulls(spark, data_dir))
    )


def price_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every bar, so a staged value can be compared with the versions it superseded."""
    return revisions.build_bar_history(
        read_payloads(spark, data_dir, "bronze_time_series_daily")
    )


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar that the vendor restated between two pulls, with what changed and when."""
    return revisions.find_restatements(
        read_payloads(spark, data_dir, "bronze_time_series_daily")
    )


def _publish_model(model: DataFrame, table: Table) -> DataFrame:
    model.createOrReplaceTempView(table.name)
    return model


def _quarantine_rejects(
    df: DataFrame, quarantine: Table, database: Database | None
) -> DataFrame:
    """Publish the rejected rows of ``df`` and return all rows. Writing the rejects does not reparse the payloads."""
    if database is None:
        _publish_model(get_rejected_rows(df, quarantine), quarantine)
        return df
    materialized = materialize(df)
    _publish_model(
        database.save(
            quarantine, get_rejected_rows(materialized, quarantine).distinct()
        ),
        quarantine,
    )
    return materialized
