"""Bronze payload audits that account for all data excluded from the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    map_keys,
    size,
    when,
)

from quotelake.functions.json import (
    parse_object_as_map,
    is_json,
    parse_keyed_records,
    parse_object_as_struct,
    scalar_value,
    value_type,
)
from quotelake.functions.stamps import compact_time, pull_time
from quotelake.models.companies import PROFILE_KEYS, parse_overview_pulls
from quotelake.models.prices import BAR_KEYS, SERIES_KEY, is_refused, explode_bars
from quotelake.operators.relational import prevent_filter_pushdown
from quotelake.sources.inputs import OVERVIEW, TIME_SERIES_DAILY, Bronze

# Top-level keys the vendor uses to return a notice instead of data.
NOTICE_KEYS = ("Information", "Note", "Error Message")


def profile_timestamp_formats(bronze: Bronze) -> DataFrame:
    """Return the format, parsed timestamp, date and row count of each distinct ``ingested_at`` value per table."""
    timestamp_counts = (
        bronze.stacked()
        .groupBy("table_name", "ingested_at")
        .agg(count("*").alias("row_count"))
    )
    timestamp_format = (
        when(isnotnull(compact_time("ingested_at")), "compact")
        .when(isnotnull("pulled_at"), "iso")
        .otherwise("unreadable")
    )
    return timestamp_counts.withColumn("pulled_at", pull_time()).select(
        "table_name",
        "ingested_at",
        timestamp_format.alias("stamp_format"),
        "pulled_at",
        expr("cast(pulled_at as date) as pull_date"),
        "row_count",
    )


def find_invalid_values(bronze: Bronze) -> DataFrame:
    """Return each raw payload value that fails strict casting, with the number of bronze rows that contain it."""
    invalid_market_caps = (
        parse_overview_pulls(bronze.overview)
        .filter("reason is not null")
        .selectExpr(
            f"'{OVERVIEW}' as table_name",
            "symbol",
            "ingested_at",
            "string(null) as date_key",
            f"'{PROFILE_KEYS['market_cap']}' as field",
            "record as raw_value",
        )
    )
    invalid_value_exprs = {"date": "if(price_date is null, date_key, null)"}
    invalid_value_exprs |= {
        key: f"if({is_refused(column)}, {column}_text, null)"
        for column, key in BAR_KEYS.items()
    }
    field_structs = ", ".join(
        f"struct('{field}', {value})" for field, value in invalid_value_exprs.items()
    )
    is_valid = f"coalesce({', '.join(invalid_value_exprs.values())}) is null"
    invalid_bar_values = (
        explode_bars(bronze.time_series_daily)
        .selectExpr(
            f"'{TIME_SERIES_DAILY}' as table_name",
            "symbol",
            "ingested_at",
            "date_key",
            f"inline(if({is_valid}, null, array({field_structs}))) as (field, raw_value)",
        )
        .filter("raw_value is not null")
    )
    invalid_values = invalid_market_caps.unionByName(invalid_bar_values)
    return invalid_values.groupBy(*invalid_values.columns).agg(
        count("*").alias("occurrences")
    )


def with_usability(bronze: Bronze) -> DataFrame:
    """Union the bronze tables and add ``is_usable``: true if a profile has a ticker or a series has any bars."""
    ticker_key = PROFILE_KEYS["ticker"]
    profiles = bronze.overview.select(
        "*",
        prevent_filter_pushdown(
            {"payload": parse_object_as_struct("raw_json", [ticker_key])}
        ),
    )
    has_bars = coalesce(
        size(parse_keyed_records("raw_json", SERIES_KEY, [])) > 0, lit(False)
    )
    return Bronze(
        profiles.withColumn(
            "is_usable", isnotnull(scalar_value(f"payload.{ticker_key}"))
        ).drop("payload"),
        bronze.time_series_daily.select(
            "*", prevent_filter_pushdown({"is_usable": has_bars})
        ),
    ).stacked()


def count_unusable_payloads(bronze: Bronze) -> DataFrame:
    """Count the payloads that no model can use, by table, symbol and reason."""
    unusable = with_usability(bronze).filter("not is_usable")
    reason = (
        when(isnull("members") & ~is_json("raw_json"), "invalid_json")
        .when(arrays_overlap(map_keys("members"), lit(list(NOTICE_KEYS))), "notice")
        .when(size("members") == 0, "empty")
        .otherwise("other_shape")
    )
    return (
        unusable.withColumns(
            {"members": parse_object_as_map("raw_json"), "pulled_at": pull_time()}
        )
        .withColumn("reason", reason)
        .groupBy("table_name", "symbol", "reason")
        .agg(
            count("*").alias("payloads"),
            F.min("pulled_at").alias("first_pull"),
            F.max("pulled_at").alias("last_pull"),
        )
    )


def profile_schema_drift(bronze: Bronze) -> DataFrame:
    """Return payload and symbol counts and first and last seen times per table, top-level key and JSON type."""
    entries_sql = (
        "transform(array_distinct(map_keys(members)), key -> struct(key, members[key]))"
    )
    json_fields = (
        bronze.stacked()
        .select(
            "table_name",
            "symbol",
            prevent_filter_pushdown(
                {"pulled_at": pull_time(), "members": parse_object_as_map("raw_json")}
            ),
        )
        .selectExpr(
            "table_name",
            "symbol",
            "pulled_at",
            f"inline({entries_sql}) as (json_key, member)",
        )
    )
    return json_fields.groupBy(
        "table_name", "json_key", value_type("member").alias("json_type")
    ).agg(
        count("*").alias("payloads"),
        count_distinct("symbol").alias("symbols"),
        F.min("pulled_at").alias("first_seen"),
        F.max("pulled_at").alias("last_seen"),
    )


def reconcile_bars(bars: DataFrame) -> DataFrame:
    """Reconcile validated bar counts per symbol: every delivered bar is staged, superseded or quarantined."""
    daily_counts = bars.groupBy("symbol", "price_date").agg(
        expr("count_if(reason is null) as accepted"),
        expr("count_if(reason != 'invalid_json') as quarantined"),
        expr("count_if(reason = 'invalid_json') as broken_payloads"),
    )
    return daily_counts.groupBy("symbol").agg(
        expr("sum(accepted + quarantined) as delivered"),
        expr("count_if(accepted > 0) as staged"),
        expr("sum(greatest(accepted - 1, 0)) as superseded"),
        expr("sum(quarantined) as quarantined"),
        expr("sum(broken_payloads) as broken_payloads"),
    )


def find_mismatched_tickers(pulls: DataFrame) -> DataFrame:
    """Return mismatched pairs of requested symbol and reported ticker, with the mismatch kind and time range.

    Prices are keyed by symbol and companies by ticker, so a mismatched symbol's bars may fail to join to their company.
    """
    mismatch_kind_sql = """
        case when symbol is null then 'no_symbol' when upper(trim(symbol)) = upper(trim(ticker)) then 'spelling'
             else 'other_ticker' end as kind"""
    return (
        pulls.filter("symbol is distinct from ticker")
        .groupBy("symbol", "ticker", expr(mismatch_kind_sql))
        .agg(
            count("*").alias("pulls"),
            F.min("ingested_at_ts").alias("first_pull"),
            F.max("ingested_at_ts").alias("last_pull"),
        )
    )
