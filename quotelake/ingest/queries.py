"""Dry runs of the ingestion jobs. Each writes to scratch storage and returns the stored results.

Raw files are read from the ``raw_files`` table unless a ``raw_folder`` is given.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quotelake.functions.stamps import instant, pull_time
from quotelake.ingest import bronze, envelopes, responses, retention
from quotelake.ingest.bronze import PULL_KEY_COLUMNS
from quotelake.sources.database import Database
from quotelake.sources.inputs import read_payloads
from quotelake.sources.raw_folder import read_raw_folder
from quotelake.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every request and quarantine the failures."""
    classified = responses.classify_responses(
        read_payloads(spark, data_dir, "api_responses")
    )
    outcomes = materialize(
        classified.withColumn("body", expr("if(outcome = 'ok', null, body)")).distinct()
    )
    responses.quarantine_failures(outcomes, Database.scratch(spark))
    return outcomes.select("request_id", "function", "symbol", "outcome", "message")


def land_raw_envelopes(
    spark: SparkSession, data_dir: str, raw_folder: str | None = None
) -> DataFrame:
    """Land successful responses as envelope files and read them back. Returned paths are unescaped."""
    raw_folder = raw_folder or create_scratch_folder(spark)
    responses.land_responses(
        read_payloads(spark, data_dir, "api_responses"),
        raw_folder,
        Database.scratch(spark),
    )
    landed_files = envelopes.parse_envelopes(read_raw_folder(spark, raw_folder))
    return landed_files.selectExpr(
        f"{envelopes.EXPECTED_PATH_EXPR} as path",
        *envelopes.HEADER_KEYS,
        "raw_json as data",
    )


def raw_file_validation(
    spark: SparkSession, data_dir: str, raw_folder: str | None = None
) -> DataFrame:
    """Return each raw file's validation status and whether its path matches its envelope header."""
    return envelopes.validate_files(_read_raw_files(spark, data_dir, raw_folder))


def bronze_reload(
    spark: SparkSession,
    data_dir: str,
    raw_folder: str | None = None,
    database: Database | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return bronze after two full reloads of the raw files; reloading must be idempotent."""
    database = database or Database.scratch(spark, "bronze")
    files = _read_raw_files(spark, data_dir, raw_folder)
    for _ in range(2):
        log.info(
            "Rows loaded: %s",
            bronze.load_bronze(database, files, replace=True, strict=strict),
        )
    return bronze.read_stored_bronze(database).stacked()


def bronze_append(
    spark: SparkSession, data_dir: str, raw_folder: str | None = None
) -> DataFrame:
    """Count rows per pull before and after appending the raw files to a copy of bronze."""
    database = _create_bronze_copy(spark, data_dir, "bronze")
    before = bronze.read_stored_bronze(database).stacked()
    log.info(
        "Rows loaded: %s",
        bronze.load_bronze(database, _read_raw_files(spark, data_dir, raw_folder)),
    )
    counts = (
        _union_before_and_after(before, database)
        .groupBy(*PULL_KEY_COLUMNS)
        .agg(*_row_count_aggregates())
    )
    return counts.selectExpr(
        *PULL_KEY_COLUMNS,
        "rows_before",
        "rows_after - rows_before as rows_appended",
        "rows_after",
    )


def bronze_incremental_load(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 12, 24)
) -> DataFrame:
    """Return the pulls appended by three incremental loads: one at ``first_run_at`` and two after all files arrive."""
    database = _create_bronze_copy(spark, data_dir)
    files = read_payloads(spark, data_dir, "raw_files")
    for available_files in (
        files.filter(col("modified_at") < instant(first_run_at)),
        files,
        files,
    ):
        bronze.load_new_pulls(database, available_files)
    appended = database.read(bronze.LOADED_FILES).filter("outcome = 'appended'")
    return appended.select("table_name", "symbol", "ingested_at", "path", "run")


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of bronze and return before/after row counts and remaining payload bytes per pull date."""
    database = _create_bronze_copy(spark, data_dir)
    before = bronze.read_stored_bronze(database).stacked()
    retention.compact_bronze(database)
    return (
        _union_before_and_after(before, database)
        .groupBy("table_name", pull_time().cast("date").alias("pull_date"))
        .agg(*_row_count_aggregates(), F.sum("payload_bytes").alias("payload_bytes"))
    )


def bronze_archive_superseded(
    spark: SparkSession, data_dir: str, older_than: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Run the retention job on a copy of bronze and count retained and archived price pulls per symbol."""
    database = _create_bronze_copy(spark, data_dir)
    retention.archive_superseded(database, older_than)
    retained = database.read(bronze.BRONZE_PRICES).selectExpr(
        "symbol", "false as is_archived", "0 as bytes"
    )
    archived = database.read(retention.PRICE_ARCHIVE).selectExpr(
        "symbol", "true", "octet_length(raw_json)"
    )
    return (
        retained.union(archived)
        .groupBy("symbol")
        .agg(
            expr("count_if(not is_archived) as rows_kept"),
            expr("count_if(is_archived) as rows_archived"),
            expr("sum(bytes) as archived_bytes"),
        )
    )


def _read_raw_files(
    spark: SparkSession, data_dir: str, raw_folder: str | None
) -> DataFrame:
    return (
        read_raw_folder(spark, raw_folder)
        if raw_folder
        else read_payloads(spark, data_dir, "raw_files")
    )


def _create_bronze_copy(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> Database:
    database = Database.scratch(spark, name)
    bronze.copy_bronze(database, data_dir)
    return database


def _union_before_and_after(before: DataFrame, database: Database) -> DataFrame:
    after = bronze.read_stored_bronze(database).stacked()
    return before.selectExpr(
        *PULL_KEY_COLUMNS, "false as is_after", "0 as payload_bytes"
    ).union(after.selectExpr(*PULL_KEY_COLUMNS, "true", "octet_length(raw_json)"))


def _row_count_aggregates() -> list[Column]:
    return [
        expr("count_if(not is_after) as rows_before"),
        expr("count_if(is_after) as rows_after"),
    ]
