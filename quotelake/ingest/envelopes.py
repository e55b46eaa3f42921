"""Build, validate and parse the JSON envelope that wraps each raw payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    when,
)

from quotelake.functions.json import parse_object_as_map, json_text, scalar_value
from quotelake.operators.relational import prevent_filter_pushdown, labels_where
from quotelake.sources.inputs import BRONZE_NAMES, Bronze

# Mapping from bronze columns to envelope keys, followed by the payload key.
HEADER_KEYS = {
    "ingested_at": "_ingested_at",
    "source": "_source",
    "function": "_function",
    "symbol": "_symbol",
}
PAYLOAD_KEY = "data"

BRONZE_COLUMNS = [*HEADER_KEYS, "raw_json"]
FILE_NAME_EXPR = "concat(symbol, '_', ingested_at, '.json')"
EXPECTED_PATH_EXPR = f"concat(lower(function), '/', {FILE_NAME_EXPR})"
LOADABLE_PATH_PATTERN = rf"\A({'|'.join(BRONZE_NAMES)})/[^/]+\.json\z"


def build_envelope(payload: str) -> Column:
    """Build an envelope from the four header columns, embedding the JSON text ``payload`` unchanged."""
    header = to_json(
        struct(*(col(column).alias(key) for column, key in HEADER_KEYS.items())),
        {"ignoreNullFields": "false"},
    )
    return concat(
        regexp_replace(header, r"\}\z", f',"{PAYLOAD_KEY}":'), payload, lit("}")
    )


def parse_envelopes(files: DataFrame) -> DataFrame:
    """Parse each file, adding ``status`` (ok, malformed or missing_key), ``missing_keys`` and the bronze columns.

    A key with a null value does not count as missing.
    """
    is_missing = {
        key: f"not map_contains_key(members, '{key}')"
        for key in (*HEADER_KEYS.values(), PAYLOAD_KEY)
    }
    status = "case when members is null then 'malformed' when missing_keys is null then 'ok' else 'missing_key' end"
    return (
        files.select(
            "*", prevent_filter_pushdown({"members": parse_object_as_map("content")})
        )
        .withColumns(
            {
                "missing_keys": nullif(
                    array_join(labels_where(is_missing), ","), lit("")
                ),
                **{
                    column: scalar_value(f"members['{key}']")
                    for column, key in HEADER_KEYS.items()
                },
                "raw_json": json_text(f"members['{PAYLOAD_KEY}']"),
            }
        )
        .withColumn("status", expr(status))
        .drop("members")
    )


def parse_loadable_files(
    files: DataFrame, tables: tuple[str, ...] = BRONZE_NAMES
) -> DataFrame:
    """Parse the ``.json`` files directly under the folder of each of ``tables``, adding ``table_name``.

    ``raw_json`` is populated only for valid files, and ``content`` is retained only for invalid ones.
    """
    with_table_name = files.withColumn(
        "table_name", regexp_extract("path", LOADABLE_PATH_PATTERN, 1)
    )
    return parse_envelopes(
        with_table_name.filter(col("table_name").isin(*tables))
    ).withColumns(
        {
            "content": expr("if(status = 'ok', null, content)"),
            "raw_json": expr("if(status = 'ok', raw_json, null)"),
        }
    )


def bronze_rows(parsed_files: DataFrame) -> Bronze:
    """Split the valid rows from :func:`parse_loadable_files` by bronze table."""
    valid_files = parsed_files.filter("status = 'ok'")
    return Bronze(
        *(
            valid_files.filter(f"table_name = '{name}'").select(*BRONZE_COLUMNS)
            for name in BRONZE_NAMES
        )
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's validation ``status`` and, for valid files, whether the path matches the envelope header."""
    is_loadable = col("path").rlike(LOADABLE_PATH_PATTERN)
    parsed_files = parse_envelopes(
        files.select("path", when(is_loadable, col("content")).alias("content"))
    )
    return parsed_files.select(
        "path",
        when(is_loadable, col("status")).otherwise("ignored").alias("status"),
        "missing_keys",
        expr(f"if(status = 'ok', path <=> {EXPECTED_PATH_EXPR}, null)").alias(
            "path_matches"
        ),
    )
