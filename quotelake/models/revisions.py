"""Bar revision history: every pull's version of a bar, and the changes between versions.

A bar can have as many versions as its symbol has pulls, so both reports use operators that split a group across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, count, desc_nulls_last, lit

from quotelake.models.prices import BAR_VALUE_COLUMNS, parse_bars
from quotelake.models.screening import accepted
from quotelake.models.tables import STG_DAILY_PRICES
from quotelake.operators.latest import first_per_key
from quotelake.operators.ordered import with_previous, with_running_total
from quotelake.operators.relational import labels_where

_BAR_KEY = list(STG_DAILY_PRICES.key)
_VERSION_COLUMNS = ["ingested_at_ts", *BAR_VALUE_COLUMNS]


def build_bar_history(bronze_prices: DataFrame) -> DataFrame:
    """Return every distinct accepted bar with its number of ``copies``; ``recency_rank`` 1 is the staged version."""
    versions = (
        _get_accepted_bars(bronze_prices)
        .groupBy(*STG_DAILY_PRICES.columns)
        .agg(count("*").alias("copies"))
    )
    ranked = with_running_total(
        versions,
        _BAR_KEY,
        [desc_nulls_last(column) for column in _VERSION_COLUMNS],
        lit(1),
    )
    return ranked.selectExpr(*versions.columns, "int(running_total) as recency_rank")


def find_restatements(bronze_prices: DataFrame) -> DataFrame:
    """Return one row for each change in a bar's values between consecutive pulls of that bar."""
    timestamped = _get_accepted_bars(bronze_prices).filter("ingested_at_ts is not null")
    pulls = first_per_key(
        timestamped,
        [*_BAR_KEY, "ingested_at_ts"],
        [desc_nulls_last(column) for column in BAR_VALUE_COLUMNS],
    )
    change_conditions = {
        column: f"{column} is distinct from previous.{column}"
        for column in BAR_VALUE_COLUMNS
    }
    return (
        with_previous(pulls, _BAR_KEY, "ingested_at_ts", _VERSION_COLUMNS)
        .filter(f"previous is not null and ({' or '.join(change_conditions.values())})")
        .withColumn("changed_fields", array_join(labels_where(change_conditions), ","))
        .selectExpr(
            *_BAR_KEY,
            "ingested_at_ts as restated_at",
            "previous.ingested_at_ts as previous_pulled_at",
            "changed_fields",
            "previous.close_price as old_close",
            "close_price as new_close",
            "previous.volume as old_volume",
            "volume as new_volume",
        )
    )


def _get_accepted_bars(bronze_prices: DataFrame) -> DataFrame:
    return accepted(parse_bars(bronze_prices)).select(*STG_DAILY_PRICES.columns)
