"""Schemas, keys and partitioning of the models and their supporting tables.

Reads filter by time, and updates affect a few symbols from a given date onward, so most tables are partitioned by both.
"""

from __future__ import annotations

from quotelake.functions.casts import DECIMAL
from quotelake.functions.stamps import pull_time_sql
from quotelake.sources.tables import Partitioning, Table

_PROFILE_SCHEMA = "company_name string, sector string, industry string, exchange string, country string"
_ATTRIBUTES_SCHEMA = f"{_PROFILE_SCHEMA}, currency string, market_cap bigint"
_BAR_SCHEMA = f"open_price {DECIMAL}, high_price {DECIMAL}, low_price {DECIMAL}, close_price {DECIMAL}, volume bigint"
_BY_SYMBOL = Partitioning.by_hash("symbol")
_BY_TICKER = Partitioning.by_hash("ticker")
_PULL_PARTITIONS = (
    Partitioning(
        "quarter", "ingested_at", f"trunc(cast({pull_time_sql()} as date), 'quarter')"
    ),
    _BY_SYMBOL,
)

STG_OVERVIEW = Table(
    "stg_overview",
    f"symbol string, ingested_at string, ingested_at_ts timestamp_ntz, ticker string, {_ATTRIBUTES_SCHEMA}",
    key=("ticker",),
    partitions=(_BY_TICKER,),
)
STG_DAILY_PRICES = Table(
    "stg_daily_prices",
    f"symbol string, price_date date, ingested_at_ts timestamp_ntz, {_BAR_SCHEMA}",
    key=("symbol", "price_date"),
    partitions=(Partitioning.by_quarter("price_date"), _BY_SYMBOL),
)
DIM_COMPANY = Table(
    "dim_company_overview_scd2",
    f"ticker string, {_ATTRIBUTES_SCHEMA}, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz, is_current boolean",
    key=("ticker", "dbt_valid_from"),
    partitions=(Partitioning.by_quarter("dbt_valid_from"), _BY_TICKER),
)
FCT_DAILY_PRICES = Table(
    "fct_daily_prices",
    f"symbol string, price_date date, {_BAR_SCHEMA}, {_PROFILE_SCHEMA}, market_cap bigint, "
    "company_info_valid_from timestamp_ntz, company_info_valid_to timestamp_ntz",
    key=("symbol", "price_date"),
    partitions=(Partitioning.by_month("price_date"), _BY_SYMBOL),
)
MODELS = {
    table.name: table
    for table in (STG_OVERVIEW, STG_DAILY_PRICES, DIM_COMPANY, FCT_DAILY_PRICES)
}

# The typed pulls that the dimension is built from. Versions alone are not enough to handle a late-arriving pull: it
# may split a version, and only the subsequent pulls show when the previous values resumed.
COMPANY_PULLS = Table(
    "company_pulls",
    f"ticker string, pulled_at timestamp_ntz, {_ATTRIBUTES_SCHEMA}",
    partitions=(Partitioning.by_quarter("pulled_at"), _BY_TICKER),
)

_REJECTED_PULL_SCHEMA = (
    "symbol string, ingested_at string, ticker string, reason string, record string"
)
STG_OVERVIEW_QUARANTINE = Table(
    "stg_overview_quarantine", _REJECTED_PULL_SCHEMA, partitions=_PULL_PARTITIONS
)
DIM_COMPANY_QUARANTINE = Table(
    "dim_company_overview_scd2_quarantine",
    _REJECTED_PULL_SCHEMA,
    partitions=_PULL_PARTITIONS,
)
STG_DAILY_PRICES_QUARANTINE = Table(
    "stg_daily_prices_quarantine",
    "symbol string, ingested_at string, date_key string, reason string, record string",
    partitions=_PULL_PARTITIONS,
)
