"""Row-level merges into partitioned tables. Inserts append; only partitions with updates or deletes are rewritten."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from quotelake.operators.changes import apply_changes, compute_changes
from quotelake.operators.key_filter import split_by_keys
from quotelake.operators.latest import latest_per_key
from quotelake.operators.relational import join_null_safe, union_all
from quotelake.sources.database import Database, PendingWrite
from quotelake.sources.pruning import get_affected_folders
from quotelake.sources.scratch import materialize
from quotelake.sources.tables import Table
from quotelake.sources.upkeep import find_fragmented_folders


def write_upsert(
    database: Database,
    table: Table,
    incoming: DataFrame,
    time_column: str,
    tie_breakers: Sequence[str],
    enrich_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> PendingWrite:
    """Upsert ``incoming``, which should be materialized, into ``table``, keeping the latest row per key.

    Only incoming keys are compared, and outdated or duplicate rows cause no write. ``enrich_fn`` adds any table columns
    missing from ``incoming`` to the upserted rows, and should return them grouped by partition.
    """
    if affected_folders := get_affected_folders(database, table, incoming):
        upserts = _resolve_upsert_changes(
            incoming,
            database.read(table, affected_folders),
            table.key,
            time_column,
            tie_breakers,
        )
    else:
        upserts = latest_per_key(
            incoming, table.key, time_column, tie_breakers
        ).withColumn("action", lit("inserted"))
        if not enrich_fn:
            return database.write(table, upserts)
    upserts = materialize(upserts, compact=True)
    if not enrich_fn:
        return write_changes(database, table, upserts)
    missing_columns = {
        column: lit(None) for column in table.columns if column not in incoming.columns
    }
    deletes = upserts.filter("action = 'updated'").withColumns(
        {**missing_columns, "action": lit("deleted")}
    )
    return write_changes(
        database,
        table,
        deletes,
        [enrich_fn(upserts.drop("action")).select(*table.columns)],
    )


def write_changes(
    database: Database,
    table: Table,
    changes: DataFrame,
    partitioned_dfs: Sequence[DataFrame] = (),
) -> PendingWrite:
    """Insert, update and delete rows according to the ``action`` column of ``changes``, which should be materialized.

    ``partitioned_dfs`` holds extra rows to insert that are already grouped by partition. Unchanged rows in a rewritten
    partition are also already grouped, so they are copied to new files without a shuffle. Changed rows add files on
    every merge, so a partition fragmented into many small files is compacted with a full shuffle instead.
    """
    updates_and_deletes = changes.filter("action != 'inserted'")
    affected_folders = get_affected_folders(database, table, updates_and_deletes)
    fragmented_folders = find_fragmented_folders(database, table, affected_folders)
    rows_to_shuffle = database.read(table, fragmented_folders)
    if compact_folders := sorted(set(affected_folders).difference(fragmented_folders)):
        candidates, unchanged = split_by_keys(
            database.read(table, compact_folders), updates_and_deletes, table.key
        )
        rows_to_shuffle = rows_to_shuffle.unionByName(candidates)
        partitioned_dfs = [*partitioned_dfs, unchanged]
    inserts = changes.filter("action = 'inserted'").select(*table.columns)
    merged = database.group(
        table,
        apply_changes(rows_to_shuffle, updates_and_deletes, table.key).unionByName(
            inserts
        ),
    )
    return database.write(
        table, union_all([merged, *partitioned_dfs]), grouped=True
    ).superseding(affected_folders)


def write_recomputed_rows(
    database: Database, table: Table, existing: DataFrame, recomputed: DataFrame
) -> PendingWrite:
    """Replace ``existing``, a subset of the table's rows, with ``recomputed``, skipping unchanged partitions."""
    if not database.folders(table):
        return database.write(table, recomputed)
    return write_changes(
        database, table, materialize(compute_changes(existing, recomputed, table.key))
    )


def append_missing_rows(
    database: Database, table: Table, df: DataFrame
) -> PendingWrite:
    """Idempotently append the distinct rows of ``df`` that are not already in ``table``.

    Only the partitions present in ``df`` are scanned. Rows match on the table's key, or on all columns if it has none.
    """
    join_keys = table.key or table.columns
    existing_keys = database.read(
        table, get_affected_folders(database, table, df)
    ).select(*join_keys)
    return database.write(
        table,
        join_null_safe(
            df.select(*table.columns), existing_keys, join_keys, "anti"
        ).distinct(),
    )


def _resolve_upsert_changes(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row per key with its ``action``, unless the existing row ranks the same or higher."""
    # Struct equality treats null fields as equal and, unlike a null-safe join, reuses the deduplication shuffle.
    join_key = struct(*keys).alias("_key")
    sort_key = struct(time_column, *tie_breakers)
    latest_incoming = latest_per_key(
        incoming.select(join_key, "*"), ["_key"], time_column, tie_breakers
    )
    candidates, _ = split_by_keys(existing, incoming, keys)
    joined = latest_incoming.join(
        candidates.select(join_key, sort_key.alias("_stored")), "_key", "left"
    )
    action = when(isnull("_stored"), "inserted").when(
        sort_key > col("_stored"), "updated"
    )
    value_columns = [column for column in incoming.columns if column not in keys]
    return joined.select("_key.*", *value_columns, action.alias("action")).filter(
        "action is not null"
    )
