"""Partition pruning: find the partitions that a batch of rows can affect, so that only those are read."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quotelake.sources.database import Database, PendingWrite
from quotelake.sources.tables import NULL_PARTITION, Table


def get_affected_partitions(
    database: Database, table: Table, df: DataFrame
) -> set[tuple[str, ...]]:
    """Collect the distinct partition values of ``df``. The result is bounded by calendar days times hash buckets."""
    specs = table.with_buckets(database.buckets).partitions
    partition_exprs = [
        f"coalesce(cast({spec.value} as string), '{NULL_PARTITION}') as {spec.name}"
        for spec in specs
    ]
    return set(map(tuple, df.selectExpr(*partition_exprs).distinct().collect()))


def get_affected_folders(database: Database, table: Table, df: DataFrame) -> list[str]:
    """Return the published folders of the partitions that the rows of ``df`` belong to."""
    folders = database.folders(table)
    affected_partitions = (
        get_affected_partitions(database, table, df)
        if folders and table.partitions
        else {()}
    )
    return [
        folder
        for folder in folders
        if table.partition_of(folder) in affected_partitions
    ]


def read_since(
    database: Database,
    table: Table,
    start_times_df: DataFrame,
    pending: Sequence[PendingWrite] = (),
) -> DataFrame:
    """Read the partitions that can contain the given keys from their start times onward.

    ``table`` must be partitioned by period and bucket. ``start_times_df`` has two columns: a key and the earliest
    time to read for that key.
    """
    period, bucket = table.partitions
    folders, min_period_by_bucket = database.folders(table, pending), {}
    if folders:
        start_partitions = get_affected_partitions(
            database, table, start_times_df.toDF(bucket.source, period.source)
        )
        min_period_by_bucket = {
            bucket_id: start
            for start, bucket_id in sorted(start_partitions, reverse=True)
        }

    def should_read(folder: str) -> bool:
        start, bucket_id = table.partition_of(folder)
        return (
            bucket_id in min_period_by_bucket
            and start >= min_period_by_bucket[bucket_id]
        )

    return database.read(table, list(filter(should_read, folders)))


def read_buckets(
    database: Database,
    table: Table,
    keys_df: DataFrame,
    pending: Sequence[PendingWrite] = (),
) -> DataFrame:
    """Like :func:`read_since`, but read all periods for the keys in the single-column ``keys_df``."""
    return read_since(database, table, keys_df.select("*", lit(str(date.min))), pending)
