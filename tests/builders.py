"""Builders for small input tables. All companies, symbols and payloads are synthetic test data."""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.sources.inputs import BRONZE_SCHEMA, SCHEMAS, Bronze

ALL_SCHEMAS = {
    **SCHEMAS,
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, o_orderstatus string, "
    "o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_shipdate timestamp_ntz",
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def table(spark, name: str, rows) -> DataFrame:
    return make_df(spark, ALL_SCHEMAS[name], rows)


def bronze(spark, overview=(), prices=()) -> Bronze:
    return Bronze(
        make_df(spark, BRONZE_SCHEMA, overview), make_df(spark, BRONZE_SCHEMA, prices)
    )


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in ALL_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def format_timestamp(timestamp: datetime | str) -> str:
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return timestamp.strftime("%Y%m%dT%H%M%SZ")


def profile(ticker, **overrides) -> dict:
    defaults = {
        "Name": f"{ticker} Corp",
        "Sector": "RETAIL",
        "Industry": "SHOPS",
        "Exchange": "NYSE",
        "Country": "USA",
    }
    return {
        "Symbol": ticker,
        **defaults,
        "Currency": "USD",
        "MarketCapitalization": "1000",
        **overrides,
    }


def bar(close, volume="100", open=None, high=None, low=None) -> dict:
    prices = {"1. open": open, "2. high": high, "3. low": low, "4. close": close}
    return {key: close if value is None else value for key, value in prices.items()} | {
        "5. volume": volume
    }


def series(bars: dict) -> dict:
    return {
        "Meta Data": {"1. Information": "Bars"},
        "Time Series (Daily)": {str(day): b for day, b in bars.items()},
    }


def serialize_payload(payload) -> str:
    return payload if isinstance(payload, str) else json.dumps(payload)


def overview_row(symbol, ingested_at, payload=None) -> tuple:
    return (
        ingested_at,
        "quote_feed",
        "OVERVIEW",
        symbol,
        serialize_payload(profile(symbol) if payload is None else payload),
    )


def price_row(symbol, ingested_at, payload) -> tuple:
    return (
        ingested_at,
        "quote_feed",
        "TIME_SERIES_DAILY",
        symbol,
        serialize_payload(payload),
    )


def raw_file(
    row: tuple, path: str | None = None, modified_at: datetime = datetime(2024, 12, 26)
) -> tuple:
    """Convert a bronze row to a raw file record of ``(path, modified_at, content)``."""
    ingested_at, source, function, symbol, payload = row
    header = json.dumps(
        {
            "_ingested_at": ingested_at,
            "_source": source,
            "_function": function,
            "_symbol": symbol,
        }
    )
    content = f'{header[:-1]},\n  "data": {payload}\n}}'
    return (
        path or f"{function.lower()}/{symbol}_{ingested_at}.json",
        modified_at,
        content,
    )


def response_row(
    request_id,
    requested_at,
    symbol="AAA",
    body=None,
    function="OVERVIEW",
    status=200,
    account=1,
) -> tuple:
    body_text = serialize_payload(profile(symbol) if body is None else body)
    return request_id, account, requested_at, function, symbol, status, body_text


def weekdays(start_date: date, end_date: date) -> list[date]:
    days = (
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    )
    return [day for day in days if day.weekday() < 5]


def calendar_rows(days) -> list[tuple]:
    return [(day, datetime.combine(day, time(21))) for day in days]


def write_raw_folder(folder: Path, files) -> str:
    """Write rows of the ``raw_files`` table to disk as files and return the folder path."""
    for path, _, content in files:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(content)
    return str(folder)
