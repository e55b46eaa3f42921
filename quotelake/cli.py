"""Command-line interface with one subcommand per job, for use by a scheduler. Exit status 1 means a data check failed."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake import reports
from quotelake.ingest import retention
from quotelake.ingest.bronze import (
    BadFileError,
    copy_bronze,
    load_bronze,
    load_new_pulls,
    read_stored_bronze,
    read_stored_payloads,
)
from quotelake.ingest.envelopes import validate_files
from quotelake.ingest.responses import land_responses
from quotelake.models.tables import MODELS
from quotelake.plans import incremental
from quotelake.plans.backfill import backfill_fact
from quotelake.plans.build import ModelResult, build_warehouse
from quotelake.plans.refresh import refresh_warehouse
from quotelake.quality import suite
from quotelake.quality.freshness import check_table_freshness
from quotelake.quality.rules import RULE_REPORT, run_rules
from quotelake.session import build_session
from quotelake.sources import upkeep
from quotelake.sources.database import DEFAULT_BUCKETS, Database
from quotelake.sources.inputs import SCHEMAS, Bronze
from quotelake.sources.raw_folder import read_raw_folder
from quotelake.sources.scratch import short_lived_scratch
from quotelake.streaming.jobs import STREAMING_JOBS
from quotelake.streaming.warehouse import watch_raw_folder

_OPTIONS = {
    "responses": {"required": True, "help": "Parquet table of vendor responses"},
    "raw": {"required": True, "help": "the raw landing folder"},
    "bronze": {
        "required": True,
        "metavar": "[NAME=]FOLDER",
        "help": "the bronze database",
    },
    "target": {
        "required": True,
        "metavar": "[NAME=]FOLDER",
        "help": "the database of the models",
    },
    "database": {"required": True, "metavar": "[NAME=]FOLDER", "help": "any database"},
    "data": {
        "required": True,
        "help": "folder of input tables, one <name>.parquet each",
    },
    "mode": {
        "choices": ("append", "replace", "new"),
        "default": "append",
        "help": "what to do with loaded pulls",
    },
    "strict": {
        "action": "store_true",
        "help": "abort on a bad file instead of quarantining it",
    },
    "exclude": {
        "nargs": "+",
        "default": [],
        "choices": list(MODELS),
        "metavar": "MODEL",
        "help": "models to leave",
    },
    "warnings-as-errors": {
        "action": "store_true",
        "help": "let every failed check block dependants",
    },
    "resume": {
        "action": "store_true",
        "help": "reuse the models that the previous build finished",
    },
    "lenient": {
        "action": "store_true",
        "help": "keep rows with a number that cannot be read, and make it null",
    },
    "buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "hash buckets of a new target; about one per GB",
    },
    "skip-checks": {
        "action": "store_true",
        "help": "do not check the models afterwards; empty the check report",
    },
    "as-of": {
        "type": datetime.fromisoformat,
        "help": "the moment to check, in UTC (default: now)",
    },
    "older-than": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "only pulls before this moment, in UTC",
    },
    "first-day": {"type": date.fromisoformat, "required": True},
    "last-day": {"type": date.fromisoformat, "required": True},
    "rules": {"help": "Parquet table of further, declared rules"},
    "every": {
        "help": "keep running, looking for files at this interval, such as '1 minute'"
    },
    "job": {
        "required": True,
        "choices": list(STREAMING_JOBS),
        "help": "what to keep current",
    },
    "name": {
        "required": True,
        "choices": sorted(reports.get_reports_by_name()),
        "metavar": "REPORT",
        "help": "see 'list-reports'",
    },
    "output": {
        "help": "new folder for the result as Parquet (default: print the first rows)"
    },
}


def land(spark: SparkSession, responses: str, raw: str, bronze: str) -> None:
    """Write successful vendor responses to the raw folder and quarantine failed ones."""
    print(
        "Files landed:",
        land_responses(
            _read_parquet(spark, responses, "api_responses"), raw, _open(spark, bronze)
        ),
    )


def validate(spark: SparkSession, raw: str) -> bool:
    """Count the raw files by validation status."""
    counts = (
        validate_files(read_raw_folder(spark, raw))
        .groupBy("status", "path_matches")
        .count()
    )
    return any(
        row.status in ("malformed", "missing_key") for row in _print_summary(counts)
    )


def load(spark: SparkSession, raw: str, bronze: str, mode: str, strict: bool) -> None:
    """Load the raw folder into bronze."""
    database = _open(spark, bronze)
    files = read_raw_folder(spark, raw)
    if mode == "new":
        print("Finished incremental load", load_new_pulls(database, files, strict))
    else:
        print("Rows loaded:", load_bronze(database, files, mode == "replace", strict))


def import_bronze(spark: SparkSession, data: str, bronze: str) -> None:
    """Initialize a bronze database from existing Parquet tables without modifying them."""
    copy_bronze(_open(spark, bronze), data)


def stream(spark: SparkSession, raw: str, bronze: str, every: str | None) -> None:
    """Append raw files that arrived since the last run to bronze, each exactly once."""
    watch_raw_folder(raw, _open(spark, bronze), every).awaitTermination()


def follow(
    spark: SparkSession,
    job: str,
    data: str,
    target: str,
    every: str | None,
    buckets: int,
) -> None:
    """Run a streaming job that updates a table as new files arrive in its input tables."""
    STREAMING_JOBS[job](data, _open(spark, target, buckets), every).awaitTermination()


def freshness(spark: SparkSession, bronze: str, as_of: datetime | None) -> bool:
    """Check the age of the latest pull in each bronze table."""
    report = check_table_freshness(
        read_stored_bronze(_open(spark, bronze)), [as_of or datetime.now(UTC)]
    )
    return _has_errors(_print_summary(report))


def build(
    spark: SparkSession,
    bronze: str,
    target: str,
    exclude: list[str],
    warnings_as_errors: bool,
    resume: bool,
    lenient: bool,
    buckets: int,
) -> bool:
    """Build, store and check the four models."""
    source = _read_bronze_payloads(spark, bronze)
    database = _open(spark, target, buckets)
    return _summarize(
        build_warehouse(source, database, exclude, warnings_as_errors, resume, lenient)
    )


def check(spark: SparkSession, target: str, rules: str | None) -> bool:
    """Rerun data quality checks on the stored models and save the failing rows."""
    database = _open(spark, target)
    models = _read_stored_models(database)
    results = _print_summary(
        database.save(suite.CHECK_REPORT, suite.check_models(models))
    )
    database.save("check_failure_rows", suite.rows_behind_failures(models))
    if rules:
        results += _print_summary(
            database.save(
                RULE_REPORT,
                run_rules(_read_parquet(spark, rules, "check_rules"), models),
            )
        )
    return _has_errors(results)


def refresh(
    spark: SparkSession,
    responses: str,
    raw: str,
    bronze: str,
    target: str,
    buckets: int,
) -> bool:
    """Land, load, build and check in one run."""
    api_responses = _read_parquet(spark, responses, "api_responses")
    return _summarize(
        refresh_warehouse(
            api_responses,
            raw,
            _open(spark, bronze, buckets),
            _open(spark, target, buckets),
        )
    )


def update(
    spark: SparkSession, raw: str, target: str, skip_checks: bool, buckets: int
) -> bool:
    """Incrementally update the stored models from a raw folder, then check them."""
    database = _open(spark, target, buckets)
    new_pulls = incremental.ingest_new_files(database, read_raw_folder(spark, raw))
    incremental.upsert_profiles(database, new_pulls.overview)
    print("Fact rows changed:", incremental.refresh_fact(database, new_pulls).count())
    return _rerun_checks(database, skip_checks)


def backfill(
    spark: SparkSession,
    bronze: str,
    target: str,
    first_day: date,
    last_day: date,
    skip_checks: bool,
) -> bool:
    """Backfill a date range in the fact table, then check the models."""
    database = _open(spark, target)
    backfill_fact(database, _read_bronze_payloads(spark, bronze), first_day, last_day)
    return _rerun_checks(database, skip_checks)


def compact(spark: SparkSession, bronze: str) -> None:
    """Rewrite bronze without exact duplicates, partitioned by pull date."""
    retention.compact_bronze(_open(spark, bronze))


def archive(spark: SparkSession, bronze: str, older_than: datetime) -> None:
    """Move old, superseded price pulls from bronze to its archive."""
    retention.archive_superseded(_open(spark, bronze), older_than)


def merge_folders(spark: SparkSession, database: str) -> None:
    """Compact the small folders created by appends and streaming writes in a database's tables."""
    print("Folders saved:", upkeep.compact_folders(_open(spark, database)))


def list_unused(spark: SparkSession, database: str) -> None:
    """List orphan folders that are no longer referenced by any table in the database."""
    db = _open(spark, database)
    for folder in upkeep.find_orphan_folders(db):
        print(db.folder / folder)


def list_reports(spark: SparkSession) -> None:
    """List the reports and dry runs available to the 'report' command."""
    for name, query in sorted(reports.get_reports_by_name().items()):
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def report(spark: SparkSession, name: str, data: str, output: str | None) -> None:
    """Run a report or dry-run a job on a folder of input tables."""
    result = reports.get_reports_by_name()[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show()


_COMMANDS = (
    land,
    validate,
    load,
    import_bronze,
    stream,
    follow,
    freshness,
    build,
    check,
    refresh,
    update,
    backfill,
    compact,
    archive,
    merge_folders,
    list_unused,
    list_reports,
    report,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand in the active Spark session, creating one if needed, and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    try:
        with short_lived_scratch():
            has_failed = options.pop("command")(
                SparkSession.getActiveSession() or build_session(), **options
            )
    except (BadFileError, incremental.NeedsFullBuildError) as error:
        print("Stopped:", error)
        return 1
    return 1 if has_failed else 0


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function and one option per parameter after ``spark``."""
    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        subcommand = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subcommand.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            option = parameter.replace("_", "-")
            subcommand.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _open(
    spark: SparkSession, database: str, buckets: int = DEFAULT_BUCKETS
) -> Database:
    name, _, location = database.partition("=")
    is_named = location and name.isidentifier()
    return (
        Database(spark, location, name, buckets)
        if is_named
        else Database(spark, database, buckets=buckets)
    )


def _read_stored_models(database: Database) -> dict[str, DataFrame]:
    return {name: database.read(table) for name, table in MODELS.items()}


def _rerun_checks(database: Database, skip_checks: bool) -> bool:
    """Overwrite the check report after a write. Failed checks do not roll back the write."""
    report = suite.check_models(_read_stored_models(database))
    return _has_errors(
        _print_summary(
            database.save(
                suite.CHECK_REPORT, report.limit(0) if skip_checks else report
            )
        )
    )


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _read_bronze_payloads(spark: SparkSession, bronze: str) -> Bronze:
    return read_stored_payloads(_open(spark, bronze))


def _print_summary(summary: DataFrame) -> list:
    rows = summary.collect()
    for row in rows:
        print(*(f"{name}={value}" for name, value in row.asDict().items()))
    return rows


def _summarize(results: Mapping[str, ModelResult]) -> bool:
    for result in results.values():
        print(
            f"{result.model}: {result.action}, status {result.status}, {result.row_count} rows"
        )
    return _has_errors(results.values())


def _has_errors(results: Iterable) -> bool:
    return any(result.status == "error" for result in results)
