"""Daily bars: date-keyed price payloads exploded, cast and deduplicated to the latest pull."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.functions.casts import to_date, to_decimal, to_integer
from quotelake.functions.json import parse_keyed_records, scalar_value
from quotelake.functions.stamps import pull_time
from quotelake.models.screening import accepted
from quotelake.models.tables import STG_DAILY_PRICES, STG_DAILY_PRICES_QUARANTINE
from quotelake.operators.latest import latest_per_key
from quotelake.operators.relational import prevent_filter_pushdown

# Vendor payload keys for the time series and for each bar column.
SERIES_KEY = "Time Series (Daily)"
BAR_KEYS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
    "volume": "5. volume",
}
BAR_VALUE_COLUMNS = list(BAR_KEYS)
PRICE_COLUMNS = [column for column in BAR_KEYS if column != "volume"]


def explode_bars(bronze_prices: DataFrame) -> DataFrame:
    """Explode payloads to one row per bar, with both raw (``date_key``, ``<column>_text``) and typed values.

    Malformed JSON yields one row with the payload in ``broken_json``. A payload without bars yields no rows.
    """
    pull_columns = ["symbol", "ingested_at", "ingested_at_ts"]
    series = parse_keyed_records("raw_json", SERIES_KEY, BAR_KEYS.values())
    bars = (
        bronze_prices.withColumns({"ingested_at_ts": pull_time(), "series": series})
        .selectExpr(
            *pull_columns, "if(series is null, raw_json, null) as broken_json", "series"
        )
        .selectExpr(
            *pull_columns, "broken_json", "explode_outer(series) as (date_key, bar)"
        )
        .filter("date_key is not null or broken_json is not null")
    )
    raw_bars = bars.withColumns(
        {
            f"{column}_text": scalar_value(f"bar.`{key}`")
            for column, key in BAR_KEYS.items()
        }
    )
    return raw_bars.withColumns(
        {
            "price_date": to_date("date_key"),
            **{column: to_decimal(f"{column}_text") for column in PRICE_COLUMNS},
            "volume": to_integer("volume_text"),
        }
    )


def is_refused(column: str) -> str:
    """Return a SQL predicate over :func:`explode_bars` output that is true when a non-null value failed to cast."""
    return f"({column} is null and {column}_text is not null)"


def parse_bars(bronze_prices: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse and validate one row per bar. Rejection reasons are ``invalid_json``, ``bad_date`` and ``bad_number``.

    With ``lenient``, an unparseable number becomes null and does not cause a rejection.
    """
    has_bad_number = (
        "false" if lenient else " or ".join(map(is_refused, BAR_VALUE_COLUMNS))
    )
    reason = expr(f"""
        case when broken_json is not null then 'invalid_json' when price_date is null then 'bad_date'
             when {has_bad_number} then 'bad_number' end""")
    raw_fields = ", ".join(
        f"'{key}', {column}_text" for column, key in BAR_KEYS.items()
    )
    record = expr(
        f"if(reason is null, null, coalesce(broken_json, to_json(named_struct({raw_fields}))))"
    )
    typed = {column: expr(column) for column in ("price_date", *BAR_VALUE_COLUMNS)}
    bars = explode_bars(bronze_prices)
    passthrough_columns = [column for column in bars.columns if column not in typed]
    return bars.select(
        *passthrough_columns, prevent_filter_pushdown({**typed, "reason": reason})
    ).select(
        *STG_DAILY_PRICES.columns,
        "ingested_at",
        "date_key",
        "reason",
        record.alias("record"),
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate accepted bars to the latest pull per symbol and date. Ties go to the greatest values."""
    return latest_per_key(
        bars.select(*STG_DAILY_PRICES.columns),
        STG_DAILY_PRICES.key,
        "ingested_at_ts",
        BAR_VALUE_COLUMNS,
    )


def stage_prices(
    bronze_prices: DataFrame, strict: bool = False, lenient: bool = False
) -> DataFrame:
    """Build ``stg_daily_prices``: one typed bar per symbol and date."""
    return get_latest_bars(accepted(parse_bars(bronze_prices, lenient), strict))


def get_staged_keys(bars: DataFrame) -> DataFrame:
    """Return the distinct (symbol, date) keys of accepted bars, avoiding the cost of selecting the latest pull."""
    return accepted(bars).select(*STG_DAILY_PRICES.key).distinct()


def stage_prices_with_rejects(
    bronze_prices: DataFrame, lenient: bool = False
) -> DataFrame:
    """Return the rows of :func:`stage_prices` plus the distinct rejected rows, in a single pass over the payloads."""
    reject_columns = [
        column for column in STG_DAILY_PRICES_QUARANTINE.columns if column != "symbol"
    ]
    bars = parse_bars(bronze_prices, lenient).selectExpr(
        *STG_DAILY_PRICES.columns,
        f"if(reason is null, null, struct({', '.join(reject_columns)})) as reject",
    )
    latest = latest_per_key(
        bars, [*STG_DAILY_PRICES.key, "reject"], "ingested_at_ts", BAR_VALUE_COLUMNS
    )
    return latest.select(*STG_DAILY_PRICES.columns, "reject.*")
