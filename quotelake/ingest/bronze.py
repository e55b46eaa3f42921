"""Load raw files into the bronze tables by full reload, append or incremental load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from quotelake.ingest.envelopes import parse_loadable_files
from quotelake.operators.relational import join_null_safe, union_all
from quotelake.session import run_concurrently
from quotelake.sources.database import Database, PendingWrite
from quotelake.sources.inputs import (
    BRONZE_SCHEMA,
    OVERVIEW,
    TIME_SERIES_DAILY,
    Bronze,
    use_all_cores,
)
from quotelake.sources.raw_folder import list_raw_folder, read_raw_files
from quotelake.sources.scratch import materialize
from quotelake.sources.tables import Table

BRONZE_OVERVIEW = Table(OVERVIEW, BRONZE_SCHEMA)
BRONZE_PRICES = Table(TIME_SERIES_DAILY, BRONZE_SCHEMA)
BRONZE_TABLES = (BRONZE_OVERVIEW, BRONZE_PRICES)
FILE_QUARANTINE = Table(
    "quarantined_files",
    "path string, modified_at timestamp_ntz, status string, missing_keys string, content string",
    key=("path", "modified_at"),
)
APPENDED_PATHS = Table("appended_paths", "path string")
LOADED_FILES = Table(
    "loaded_files",
    "path string, modified_at timestamp_ntz, table_name string, symbol string, ingested_at string, "
    "outcome string, run int",
)

PULL_KEY_COLUMNS = ["table_name", "symbol", "ingested_at"]
_FILE_KEY_COLUMNS = ["path", "modified_at"]
_INCREMENTAL_RUNS = "incremental_load"


class BadFileError(ValueError):
    """Raised when a strict load encounters a malformed or incomplete file."""


def read_stored_bronze(database: Database) -> Bronze:
    """Read both bronze tables from a database, treating a missing table as empty."""
    return Bronze(*(database.read(table) for table in BRONZE_TABLES))


def read_stored_payloads(database: Database) -> Bronze:
    """Read both bronze tables for JSON parsing, with extra input splits because load sizes vary."""
    return read_stored_bronze(database).map(
        lambda df: use_all_cores(df, splits_per_core=2)
    )


def copy_bronze(database: Database, data_dir: str) -> None:
    """Initialize the database's bronze tables as writable copies of those in ``data_dir``."""
    database.adopt(
        {table: f"{data_dir}/bronze_{table.name}.parquet" for table in BRONZE_TABLES}
    )


def write_files(database: Database, files: DataFrame) -> list[PendingWrite]:
    """Parse each file once and stage it for its bronze table or the quarantine table."""
    return _write_parsed_files(database, parse_loadable_files(files))


def load_bronze(
    database: Database, files: DataFrame, replace: bool = False, strict: bool = False
) -> dict[str, int]:
    """Load every raw file, creating missing tables, and return the number of rows loaded per table.

    By default rows are appended, including duplicates, so that bronze remains an audit log of all loads. With
    ``replace`` each table is overwritten, unless its folder has no valid files. An invalid file is
    quarantined, or with ``strict`` raises :class:`BadFileError` before anything is written.
    """
    if strict:
        _raise_on_bad_files(files)
    writes = write_files(database, files)
    if replace:
        writes = [
            database.replacing(write) if write.folders else write for write in writes
        ]
    database.publish(*writes)
    return _count_written_rows(database, writes)


def load_new_pulls(database: Database, files: DataFrame, strict: bool = False) -> int:
    """Append only the pulls that are not yet in bronze, and return the run number.

    Pulls are deduplicated by table, symbol and ingestion timestamp, keeping the file with the smallest path.
    Every file is recorded in ``loaded_files`` as appended, duplicate or quarantined, and is not parsed again unless it
    is modified. This log is committed atomically with the rows, so an interruption cannot lose or duplicate a pull.
    """
    run_number = database.mark(_INCREMENTAL_RUNS) + 1
    processed_keys = database.read(LOADED_FILES).select(*_FILE_KEY_COLUMNS)
    new_keys = materialize(files.select(*_FILE_KEY_COLUMNS).subtract(processed_keys))
    writes = []
    if run_number == 1 or not new_keys.isEmpty():
        new_files = join_null_safe(files, new_keys, _FILE_KEY_COLUMNS, "semi")
        if strict:
            _raise_on_bad_files(new_files)
        writes = _write_new_pulls(
            database, materialize(parse_loadable_files(new_files)), run_number
        )
    database.publish(*writes, marks={_INCREMENTAL_RUNS: run_number})
    return run_number


def append_new_files(database: Database, raw_folder: str) -> None:
    """Append the raw files that this job has not appended before, each path exactly once.

    The paths are committed atomically with the rows. An invalid file is quarantined once and retried on the next run,
    since it may have been read while only partially written.
    """
    new_paths = list_raw_folder(database.spark, raw_folder).join(
        database.read(APPENDED_PATHS), "path", "anti"
    )
    parsed_files = materialize(
        parse_loadable_files(read_raw_files(new_paths, raw_folder))
    )
    valid_files = parsed_files.filter("status = 'ok'")
    quarantined_keys = database.read(FILE_QUARANTINE).select(*_FILE_KEY_COLUMNS)
    invalid_files = join_null_safe(
        parsed_files.filter("status != 'ok'"),
        quarantined_keys,
        _FILE_KEY_COLUMNS,
        "anti",
    )
    if (
        database.has(APPENDED_PATHS)
        and valid_files.isEmpty()
        and invalid_files.isEmpty()
    ):
        return
    bronze_writes, paths_write, quarantine_write = run_concurrently(
        database.spark,
        lambda: database.write_routed(BRONZE_TABLES, valid_files, col("table_name")),
        lambda: database.write(APPENDED_PATHS, valid_files),
        lambda: database.write(FILE_QUARANTINE, invalid_files),
    )
    database.publish(*bronze_writes, paths_write, quarantine_write)


def _write_new_pulls(
    database: Database, parsed_files: DataFrame, run_number: int
) -> list[PendingWrite]:
    existing_keys = (
        read_stored_bronze(database).stacked().select(*PULL_KEY_COLUMNS).distinct()
    )
    incoming_pulls = (
        parsed_files.filter("status = 'ok'")
        .groupBy(*PULL_KEY_COLUMNS)
        .agg(F.min("path").alias("path"))
    )
    new_paths = join_null_safe(
        incoming_pulls, existing_keys, PULL_KEY_COLUMNS, "anti"
    ).selectExpr("path", "true as is_new")
    outcome = "case when is_new then 'appended' when status = 'ok' then 'duplicate' else 'quarantined' end"
    classified = parsed_files.join(new_paths, "path", "left").withColumns(
        {"outcome": expr(outcome), "run": lit(run_number)}
    )
    data_writes, log_write = run_concurrently(
        database.spark,
        lambda: _write_parsed_files(
            database, classified.filter("outcome != 'duplicate'")
        ),
        lambda: database.write(LOADED_FILES, classified),
    )
    return [*data_writes, log_write]


def _write_parsed_files(
    database: Database, parsed_files: DataFrame
) -> list[PendingWrite]:
    target_table = expr(f"if(status = 'ok', table_name, '{FILE_QUARANTINE.name}')")
    return database.write_routed(
        [*BRONZE_TABLES, FILE_QUARANTINE], parsed_files, target_table
    )


def _raise_on_bad_files(files: DataFrame) -> None:
    if (
        invalid_file := parse_loadable_files(files)
        .filter("status != 'ok'")
        .select("path", "status")
        .first()
    ):
        raise BadFileError(f"{invalid_file.path}: {invalid_file.status}")


def _count_written_rows(
    database: Database, writes: list[PendingWrite]
) -> dict[str, int]:
    rows = union_all(
        database.read(w.table, w.folders).select(lit(w.table.name).alias("name"))
        for w in writes
    )
    return {write.table.name: 0 for write in writes} | dict(
        rows.groupBy("name").count().collect()
    )
