"""Source freshness checks per bronze table and per watchlist symbol."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from quotelake.functions.stamps import (
    compact_time,
    instant,
    micros_between,
    pull_time,
    seconds_between,
)
from quotelake.operators.relational import union_all
from quotelake.quality.payloads import with_usability
from quotelake.sources.inputs import BRONZE_NAMES, OVERVIEW, TIME_SERIES_DAILY, Bronze

# Freshness thresholds for the time since a source's last pull.
WARN_AFTER = timedelta(days=2)
ERROR_AFTER = timedelta(days=7)


def freshness_status(last_pull_column: str, as_of_column: str) -> Column:
    """Classify the time between two timestamps as ``pass``, ``warn`` or ``error``; null if either is null."""
    age_micros = micros_between(last_pull_column, as_of_column)
    microsecond = timedelta(microseconds=1)
    return (
        when(age_micros > ERROR_AFTER // microsecond, "error")
        .when(age_micros > WARN_AFTER // microsecond, "warn")
        .when(age_micros.isNotNull(), "pass")
    )


def check_table_freshness(bronze: Bronze, as_of: Sequence[datetime]) -> DataFrame:
    """Return the age and freshness status of each bronze table at each ``as_of`` timestamp.

    Only compact timestamps count, since the fetch job writes that format. A table with none gets status ``error``.
    """
    tables = {OVERVIEW: bronze.overview, TIME_SERIES_DAILY: bronze.time_series_daily}
    latest_loads = union_all(
        df.agg(
            lit(name).alias("table_name"),
            F.max(compact_time("ingested_at")).alias("max_loaded_at"),
        )
        for name, df in tables.items()
    )
    return latest_loads.withColumn(
        "as_of", explode(array(*map(instant, as_of)))
    ).select(
        "table_name",
        "as_of",
        "max_loaded_at",
        seconds_between("max_loaded_at", "as_of").alias("age_seconds"),
        coalesce(freshness_status("max_loaded_at", "as_of"), lit("error")).alias(
            "status"
        ),
    )


def get_watchlist_as_of(watchlist: DataFrame, as_of: datetime) -> DataFrame:
    """Return the distinct ``symbol`` and ``account_id`` pairs active in the watchlist on the ``as_of`` date."""
    as_of_date = instant(as_of).cast("date")
    is_inactive = (col("added_on") > as_of_date) | (col("removed_on") <= as_of_date)
    return (
        watchlist.filter(~is_inactive.eqNullSafe(True))
        .select("symbol", "account_id")
        .distinct()
    )


def with_last_pulls(symbols: DataFrame, bronze: Bronze, as_of: datetime) -> DataFrame:
    """Return each row of ``symbols`` once per ``table_name``, with its last usable pull and freshness ``status``."""
    last_pulls = (
        with_usability(bronze)
        .withColumn("pulled_at", pull_time())
        .filter(col("is_usable") & (col("pulled_at") <= instant(as_of)))
        .groupBy("symbol", "table_name")
        .agg(F.max("pulled_at").alias("last_pull"))
    )
    return (
        symbols.withColumn("table_name", explode(lit(list(BRONZE_NAMES))))
        .join(last_pulls, ["symbol", "table_name"], "left")
        .withColumn("as_of", instant(as_of))
        .withColumn(
            "status", coalesce(freshness_status("last_pull", "as_of"), lit("never"))
        )
        .drop("as_of")
    )


def check_symbol_freshness(
    watchlist: DataFrame, bronze: Bronze, as_of: datetime
) -> DataFrame:
    """Check freshness per watchlist symbol and table, so a frequently updated symbol cannot mask stale ones."""
    watched_symbols = (
        get_watchlist_as_of(watchlist, as_of)
        .groupBy("symbol")
        .agg(count("*").alias("accounts"))
    )
    return with_last_pulls(watched_symbols, bronze, as_of)
