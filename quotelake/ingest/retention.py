"""Bronze retention: deduplicate rows and archive superseded pulls without affecting downstream models."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from quotelake.functions.stamps import instant, pull_time, pull_time_sql
from quotelake.ingest.bronze import BRONZE_PRICES, BRONZE_TABLES
from quotelake.models.prices import parse_bars
from quotelake.models.screening import accepted
from quotelake.operators.relational import join_null_safe
from quotelake.sources.database import Database, PendingWrite
from quotelake.sources.inputs import BRONZE_SCHEMA, use_all_cores
from quotelake.sources.scratch import materialize
from quotelake.sources.tables import Partitioning, Table

PRICE_ARCHIVE = Table(f"{BRONZE_PRICES.name}_archive", BRONZE_SCHEMA)

_BY_PULL_DATE = Partitioning(
    "pull_date", "ingested_at", f"cast({pull_time_sql()} as date)"
)


def compact_bronze(database: Database) -> None:
    """Rewrite both bronze tables without exact duplicates, partitioned by pull date.

    The old rows stay readable until both new tables are complete, and concurrently appended rows are preserved.
    """

    def compact_table(table: Table) -> PendingWrite:
        folders = database.folders(table)
        deduplicated = database.read(table, folders).distinct()
        return database.write(
            replace(table, partitions=(_BY_PULL_DATE,)), deduplicated
        ).superseding(folders)

    database.publish_all(*(partial(compact_table, table) for table in BRONZE_TABLES))


def archive_superseded(database: Database, older_than: datetime) -> None:
    """Move price pulls that predate ``older_than`` and contribute no staged bar from bronze to the archive.

    Both tables are fully written first, then published atomically. If bronze is compacted, partitions after the
    cutoff date are not rewritten.
    """
    pull_dates = {
        folder: _BY_PULL_DATE.value_in(folder)
        for folder in database.folders(BRONZE_PRICES)
    }
    required_pulls = materialize(
        accepted(
            parse_bars(use_all_cores(database.read(BRONZE_PRICES, list(pull_dates))))
        )
        .groupBy("symbol", "price_date")
        .agg(F.max("ingested_at_ts").alias("pulled_at"))
        .filter(col("pulled_at") < instant(older_than))
        .selectExpr("symbol", "pulled_at", "true as is_needed")
        .distinct()
    )
    # Add a one-day margin in case the cutoff is in a different time zone.
    folders = [
        folder
        for folder, day in pull_dates.items()
        if day <= str(older_than.date() + timedelta(days=1))
    ]
    pulls = database.read(BRONZE_PRICES, folders).withColumn("pulled_at", pull_time())
    flagged_pulls = join_null_safe(
        pulls, required_pulls, ["symbol", "pulled_at"], "left"
    )
    is_obsolete = isnull("is_needed") & (col("pulled_at") < instant(older_than))
    target_table = when(is_obsolete, PRICE_ARCHIVE.name).otherwise(BRONZE_PRICES.name)
    bronze = (
        replace(BRONZE_PRICES, partitions=(_BY_PULL_DATE,))
        if any(pull_dates.values())
        else BRONZE_PRICES
    )
    bronze_write, archive_write = database.write_routed(
        [bronze, PRICE_ARCHIVE], flagged_pulls, target_table
    )
    database.publish(archive_write, bronze_write.superseding(folders))
