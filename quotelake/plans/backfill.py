"""Backfill a date range of the fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col

from quotelake.models.companies import build_company_dimension
from quotelake.models.fact import join_prices_to_dimension
from quotelake.models.prices import get_latest_bars, parse_bars
from quotelake.models.screening import accepted
from quotelake.models.tables import FCT_DAILY_PRICES
from quotelake.plans.build import is_lenient
from quotelake.sources.database import Database
from quotelake.sources.inputs import Bronze


def backfill_fact(
    database: Database, bronze: Bronze, start_date: date, end_date: date
) -> None:
    """Overwrite the fact rows from ``start_date`` to ``end_date``, inclusive, with rows rebuilt from all of ``bronze``.

    Only month partitions that overlap the range are read or written, and they are published atomically. Payloads that
    don't mention those months are not parsed, and out-of-range bars are filtered out before the first shuffle. Company
    versions are built from the full history. Upstream models are not modified.
    """
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    in_range = col("price_date").between(start_date, end_date)
    months = _months_in_range(start_date, end_date)
    lenient = is_lenient(database)
    bars = accepted(
        parse_bars(
            bronze.time_series_daily.filter(_build_month_prefilter(months)), lenient
        )
    )
    rebuilt = join_prices_to_dimension(
        get_latest_bars(bars.filter(in_range)),
        build_company_dimension(bronze.overview, lenient=lenient),
    )
    month_partitioning = FCT_DAILY_PRICES.partitions[0]
    target_months = set(map(str, months))
    affected_folders = [
        folder
        for folder in database.folders(FCT_DAILY_PRICES)
        if month_partitioning.value_in(folder) in target_months
    ]
    merged = (
        database.read(FCT_DAILY_PRICES, affected_folders)
        .filter(~in_range)
        .unionByName(rebuilt)
    )
    database.publish(
        database.write(FCT_DAILY_PRICES, merged).superseding(affected_folders)
    )


def _build_month_prefilter(months: list[date]) -> str:
    """Build a SQL predicate that is false only for payloads with no date in ``months``.

    Payloads with a Unicode escape that could encode a date always pass.
    """
    date_prefixes = {
        f"{month.year:04}-" if len(months) > 6 else f"{month.year:04}-{month.month:02}-"
        for month in months
    }
    return " or ".join(
        f"contains(raw_json, r'{substring}')"
        for substring in [*sorted(date_prefixes), "\\u00"]
    )


def _months_in_range(start_date: date, end_date: date) -> list[date]:
    start_month, end_month = (
        12 * day.year + day.month - 1 for day in (start_date, end_date)
    )
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(start_month, end_month + 1)
    ]
