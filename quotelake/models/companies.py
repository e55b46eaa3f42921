"""Company profiles: parsed pulls, the latest profile per ticker and the SCD Type 2 dimension."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from quotelake.functions.casts import to_integer
from quotelake.functions.json import parse_object_as_struct, scalar_value
from quotelake.functions.stamps import pull_time
from quotelake.models.screening import accepted
from quotelake.models.tables import STG_OVERVIEW
from quotelake.operators.history import (
    build_scd2_history,
    number_versions,
    deduplicate_snapshots,
)
from quotelake.operators.latest import latest_per_key
from quotelake.operators.relational import prevent_filter_pushdown

# Maps each profile column to its key in the vendor payload.
PROFILE_KEYS = {
    "ticker": "Symbol",
    "company_name": "Name",
    "sector": "Sector",
    "industry": "Industry",
    "exchange": "Exchange",
    "country": "Country",
    "currency": "Currency",
    "market_cap": "MarketCapitalization",
}
ATTRIBUTES = [column for column in PROFILE_KEYS if column != "ticker"]
PROFILE_TIE_BREAKERS = [*ATTRIBUTES, "symbol", "ingested_at"]


def parse_overview_pulls(
    bronze_overview: DataFrame,
    extra_keys: Mapping[str, str] | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Parse and validate one row per payload, dropping those without a ticker, such as notices and malformed JSON.

    A non-null market cap that is not an integer is rejected as ``bad_market_cap``, or set to null with ``lenient``.
    ``extra_keys`` maps additional string columns to their payload keys.
    """
    keys = {**PROFILE_KEYS, **(extra_keys or {})}
    parsed = {
        "ingested_at_ts": pull_time(),
        "payload": parse_object_as_struct("raw_json", keys.values()),
    }
    fields = bronze_overview.select(
        "symbol", "ingested_at", prevent_filter_pushdown(parsed)
    ).select(
        "symbol",
        "ingested_at",
        "ingested_at_ts",
        *(
            scalar_value(f"payload.`{key}`").alias(column)
            for column, key in keys.items()
        ),
    )
    invalid_market_cap = when(
        isnull(to_integer("market_cap")) & lit(not lenient), col("market_cap")
    )
    typed = fields.withColumns(
        {"market_cap": to_integer("market_cap"), "record": invalid_market_cap}
    )
    return typed.filter("ticker is not null").withColumn(
        "reason", expr("if(record is null, null, 'bad_market_cap')")
    )


def require_pull_time(pulls: DataFrame) -> DataFrame:
    """Also reject pulls with an unparseable timestamp, since they cannot be ordered in a history."""
    return pulls.withColumn(
        "reason",
        expr("coalesce(reason, if(ingested_at_ts is null, 'unreadable_time', null))"),
    )


def get_latest_pulls(pulls: DataFrame, strict: bool = False) -> DataFrame:
    """Return the latest accepted pull for each ticker, keeping all columns."""
    return latest_per_key(
        accepted(pulls, strict), ["ticker"], "ingested_at_ts", PROFILE_TIE_BREAKERS
    )


def get_latest_profiles(pulls: DataFrame, strict: bool = False) -> DataFrame:
    """Build ``stg_overview``: the latest profile for each ticker."""
    return get_latest_pulls(pulls, strict).select(*STG_OVERVIEW.columns)


def get_symbol_ticker_pairs(pulls: DataFrame) -> DataFrame:
    """Return the first and last accepted pull time for each pair of requested ``symbol`` and reported ``ticker``."""
    pull_times = F.min("ingested_at_ts").alias("first_pull"), F.max(
        "ingested_at_ts"
    ).alias("last_pull")
    return accepted(pulls).groupBy("symbol", "ticker").agg(*pull_times)


def get_company_snapshots(pulls: DataFrame, strict: bool = False) -> DataFrame:
    """Return accepted pulls with a valid timestamp as ``ticker``, ``pulled_at`` and the tracked attributes."""
    return accepted(require_pull_time(pulls), strict).selectExpr(
        "ticker", "ingested_at_ts as pulled_at", *ATTRIBUTES
    )


def build_company_scd2(snapshots: DataFrame) -> DataFrame:
    """Build ``dim_company_overview_scd2``: one row per ticker and interval of unchanged attributes."""
    history = build_scd2_history(snapshots, ["ticker"], "pulled_at", ATTRIBUTES)
    return history.withColumnsRenamed(
        {"valid_from": "dbt_valid_from", "valid_to": "dbt_valid_to"}
    )


def build_company_dimension(
    bronze_overview: DataFrame, strict: bool = False, lenient: bool = False
) -> DataFrame:
    """Build the company dimension directly from bronze."""
    return build_company_scd2(
        get_company_snapshots(
            parse_overview_pulls(bronze_overview, lenient=lenient), strict
        )
    )


def deduplicate_company_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to the snapshots used by the dimension: one per ticker and timestamp."""
    return deduplicate_snapshots(snapshots, ["ticker"], "pulled_at", ATTRIBUTES)


def number_company_versions(snapshots: DataFrame) -> DataFrame:
    """Return the deduplicated snapshots with a change flag and a version number."""
    return number_versions(
        deduplicate_company_snapshots(snapshots), ["ticker"], "pulled_at", ATTRIBUTES
    )
