"""The point-in-time fact table: daily bars with the company attributes that were valid on their date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame

from quotelake.functions.stamps import instant, pull_time
from quotelake.models import companies
from quotelake.models.prices import stage_prices
from quotelake.models.tables import (
    DIM_COMPANY,
    FCT_DAILY_PRICES,
    STG_DAILY_PRICES,
    STG_OVERVIEW,
)
from quotelake.operators.point_in_time import point_in_time_join
from quotelake.sources.inputs import Bronze
from quotelake.sources.scratch import materialize

FACT_ATTRIBUTES = (
    "company_name",
    "sector",
    "industry",
    "exchange",
    "country",
    "market_cap",
)


def with_company(
    bars: DataFrame,
    dimension: DataFrame,
    attributes: Sequence[str] = FACT_ATTRIBUTES,
    bucket: Column | None = None,
) -> DataFrame:
    """Join ``attributes`` and their validity interval onto rows that are unique by ``symbol`` and ``price_date``.

    Bars that predate a company's first pull get its first version. Bars with no matching company are kept, with nulls.
    Given a ``bucket`` expression for the symbol, the output is clustered by quarter and bucket, ready to be written.
    """
    history = dimension.selectExpr(
        "ticker as symbol",
        *attributes,
        "dbt_valid_from as company_info_valid_from",
        "dbt_valid_to as company_info_valid_to",
    )
    validity = ("company_info_valid_from", "company_info_valid_to")
    return point_in_time_join(
        bars,
        history,
        ["symbol"],
        "price_date",
        *validity,
        one_fact_per_day=True,
        bucket=bucket,
    )


def join_prices_to_dimension(
    prices: DataFrame,
    dimension: DataFrame,
    attributes: Sequence[str] = FACT_ATTRIBUTES,
    bucket: Column | None = None,
) -> DataFrame:
    """Build ``fct_daily_prices`` from the staged prices and the company dimension."""
    return with_company(prices.drop("ingested_at_ts"), dimension, attributes, bucket)


def build_daily_fact(
    bronze: Bronze,
    attributes: Sequence[str] = FACT_ATTRIBUTES,
    strict: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Build the fact table directly from bronze. ``attributes`` only affects which columns are included."""
    prices = stage_prices(bronze.time_series_daily, strict, lenient)
    return join_prices_to_dimension(
        prices,
        companies.build_company_dimension(bronze.overview, strict, lenient),
        attributes,
    )


def filter_bronze_as_of(bronze: Bronze, known_at: datetime) -> Bronze:
    """Return bronze as of ``known_at``. Later pulls and those without a valid timestamp are dropped before parsing."""
    as_of_filter = pull_time() <= instant(known_at)
    return bronze.map(lambda pulls: pulls.filter(as_of_filter))


def build_all_models(bronze: Bronze) -> dict[str, DataFrame]:
    """Build all four models, keyed by name. A query over several of them still parses each payload only once.

    To achieve this, the parsed profile pulls are materialized; the two price models reuse their first shuffle.
    """
    pulls = materialize(companies.parse_overview_pulls(bronze.overview))
    prices = stage_prices(bronze.time_series_daily)
    dimension = companies.build_company_scd2(companies.get_company_snapshots(pulls))
    return {
        STG_OVERVIEW.name: companies.get_latest_profiles(pulls),
        STG_DAILY_PRICES.name: prices,
        DIM_COMPANY.name: dimension,
        FCT_DAILY_PRICES.name: join_prices_to_dimension(prices, dimension),
    }
