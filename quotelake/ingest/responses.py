"""Classify vendor API responses and land the successful ones as raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, lower, map_contains_key, when

from quotelake.functions.json import parse_object_as_map, is_json, scalar_value
from quotelake.functions.stamps import format_compact_timestamp
from quotelake.ingest.envelopes import (
    FILE_NAME_EXPR,
    EXPECTED_PATH_EXPR,
    LOADABLE_PATH_PATTERN,
    build_envelope,
)
from quotelake.operators.latest import latest_per_key
from quotelake.operators.relational import prevent_filter_pushdown
from quotelake.plans.merge import append_missing_rows
from quotelake.session import run_concurrently
from quotelake.sources.database import Database
from quotelake.sources.inputs import SCHEMAS
from quotelake.sources.raw_folder import write_raw_files
from quotelake.sources.scratch import materialize, short_lived_scratch
from quotelake.sources.tables import Partitioning, Table

SOURCE = "quote_feed"
# Top-level keys the vendor uses to report a failure despite a successful HTTP status, in order of precedence.
FAILURE_KEYS = {"api_error": "Error Message", "rate_limit": "Note"}

RESPONSE_QUARANTINE = Table(
    "quarantined_responses",
    f"{SCHEMAS['api_responses']}, outcome string, message string",
    key=("request_id",),
    partitions=(Partitioning.by_day("requested_at"),),
)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome``, and the ``message`` for vendor-reported failures.

    The outcome is the first of ``no_answer``, ``http_error``, ``bad_json``, ``api_error``, ``rate_limit`` and
    ``ok`` that applies. Also supports streaming DataFrames.
    """
    parsed = responses.select(
        "*",
        prevent_filter_pushdown(
            {"members": when(expr("http_status < 400"), parse_object_as_map("body"))}
        ),
    )
    outcome = (
        when(isnull("http_status"), "no_answer")
        .when(expr("http_status >= 400"), "http_error")
        .when(isnull("members") & ~is_json("body"), "bad_json")
    )
    for failure, key in FAILURE_KEYS.items():
        outcome = outcome.when(map_contains_key("members", key), failure)
    message_cases = " ".join(
        f"when '{failure}' then members['{key}']"
        for failure, key in FAILURE_KEYS.items()
    )
    classified = parsed.withColumn("outcome", outcome.otherwise("ok"))
    return classified.withColumn(
        "message", scalar_value(f"case outcome {message_cases} end")
    ).drop("members")


def deduplicate_requests(responses: DataFrame) -> DataFrame:
    """Return one row per request with its outcome. Response bodies are dropped before the deduplication shuffle."""
    columns = [
        "request_id",
        "account_id",
        "requested_at",
        "function",
        "symbol",
        "outcome",
    ]
    return classify_responses(responses).select(*columns).distinct()


def quarantine_failures(classified: DataFrame, database: Database) -> None:
    """Write each failed response and its outcome to the quarantine table, unless already present."""
    database.publish(
        append_missing_rows(
            database, RESPONSE_QUARANTINE, classified.filter("outcome != 'ok'")
        )
    )


def to_raw_files(classified: DataFrame, source: str = SOURCE) -> DataFrame:
    """Convert successful responses to ``subfolder``, ``file_name`` and ``content`` columns.

    If requests within the same second map to the same file, only the latest is kept.
    """
    pulls = classified.filter("outcome = 'ok'").withColumns(
        {"ingested_at": format_compact_timestamp("requested_at"), "source": lit(source)}
    )
    with_paths = pulls.withColumns(
        {"subfolder": lower("function"), "file_name": expr(FILE_NAME_EXPR)}
    )
    latest = latest_per_key(
        with_paths, ["file_name", "subfolder"], "requested_at", ["request_id"]
    )
    return latest.select(
        "subfolder", "file_name", build_envelope("body").alias("content")
    )


def land_responses(
    responses: DataFrame, raw_folder: str, database: Database, source: str = SOURCE
) -> int:
    """Write one envelope per successful response, quarantine the failures, and return the number of files.

    A response whose file the loaders would ignore, because its symbol has a slash or its function is unknown, is landed
    and also quarantined as ``unloadable``. Reruns are idempotent: they write the same files and add no duplicate
    quarantine rows.
    """
    with short_lived_scratch():
        classified = materialize(classify_responses(responses))
        file_count, _ = run_concurrently(
            database.spark,
            lambda: write_raw_files(to_raw_files(classified, source), raw_folder),
            lambda: quarantine_failures(_flag_unloadable(classified), database),
        )
    return file_count


def _flag_unloadable(classified: DataFrame) -> DataFrame:
    is_unloadable = (col("outcome") == "ok") & ~expr(EXPECTED_PATH_EXPR).rlike(
        LOADABLE_PATH_PATTERN
    )
    with_ingested_at = classified.withColumn(
        "ingested_at", format_compact_timestamp("requested_at")
    )
    return with_ingested_at.withColumn(
        "outcome", when(is_unloadable, "unloadable").otherwise(col("outcome"))
    )
