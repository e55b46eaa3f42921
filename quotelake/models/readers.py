"""Readers that derive the models and their intermediate DataFrames on the fly from a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotelake.models import companies, fact, prices
from quotelake.sources.inputs import read_bronze_payloads, read_payloads


def read_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed profile pulls with their rejection reasons, if any."""
    return companies.parse_overview_pulls(
        read_payloads(spark, data_dir, "bronze_overview")
    )


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile per ticker."""
    return companies.get_latest_profiles(read_pulls(spark, data_dir))


def read_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company dimension."""
    return companies.build_company_dimension(
        read_payloads(spark, data_dir, "bronze_overview")
    )


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed bars from all price pulls with their rejection reasons, if any."""
    return prices.parse_bars(read_payloads(spark, data_dir, "bronze_time_series_daily"))


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged prices."""
    return prices.stage_prices(
        read_payloads(spark, data_dir, "bronze_time_series_daily")
    )


def read_fact(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = fact.FACT_ATTRIBUTES
) -> DataFrame:
    """Return the fact table with the given company ``attributes``."""
    return fact.build_daily_fact(read_bronze_payloads(spark, data_dir), attributes)
