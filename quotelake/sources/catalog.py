"""Register stored tables in the Spark catalog so they can be queried by name."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession

from quotelake.sources.files import Folder
from quotelake.sources.layout import (
    DATA_DIR,
    get_column_expressions,
    group_by_partition_levels,
)
from quotelake.sources.tables import NULL_PARTITION, Partitioning, Table


def create_database(spark: SparkSession, name: str, root: Folder) -> None:
    """Create a catalog database if it does not exist."""
    root.make(DATA_DIR)
    spark.sql(
        f"create database if not exists `{name}` location {_quote_sql_string(root.location)}"
    )


def expose_table(
    spark: SparkSession,
    database: str,
    root: Folder,
    table: Table,
    folders: Sequence[str],
    known: Collection[str],
) -> None:
    """Register ``database.table`` as a view over ``folders``, including the partition columns.

    Each folder not in ``known`` is added as a partition of an external backing table. The view selects only the
    current folders, so replacing it switches to the new set atomically.
    """
    selects = []
    for levels, group_folders in (
        group_by_partition_levels(folders) or {("table",): []}
    ).items():
        columns = ", ".join(get_column_expressions(table, levels))
        if not levels:
            selects += [
                f"select {columns} from parquet.`{folder}`" for folder in group_folders
            ]
            continue
        partitions = [
            partition for partition in table.partitions if partition.name in levels
        ]
        backing_table = f"`{database}`.`{'_'.join([table.name, *(partition.name for partition in partitions), 'folders'])}`"
        partition_ddl = ", ".join(
            [
                *(f"{partition.name} {partition.type}" for partition in partitions),
                "_folder string",
            ]
        )
        spark.sql(
            f"""
            create table if not exists {backing_table} ({table.schema}) using parquet
            partitioned by ({partition_ddl}) location {_quote_sql_string(root / DATA_DIR)}"""
        )
        if partition_clauses := [
            _partition_clause(partitions, root, folder)
            for folder in group_folders
            if folder not in known
        ]:
            spark.sql(
                f"alter table {backing_table} add if not exists {' '.join(partition_clauses)}"
            )
        folder_literals = ", ".join(map(_quote_sql_string, group_folders)) or "null"
        selects.append(
            f"select {columns} from {backing_table} where _folder in ({folder_literals})"
        )
    spark.sql(
        f"create or replace view `{database}`.`{table.name}` as {' union all '.join(selects)}"
    )


def _partition_clause(
    partitions: Sequence[Partitioning], root: Folder, folder: str
) -> str:
    values = {
        **{partition.name: partition.value_in(folder) for partition in partitions},
        "_folder": folder,
    }
    spec = (
        f"{name} = {'null' if value == NULL_PARTITION else _quote_sql_string(value)}"
        for name, value in values.items()
    )
    return f"partition ({', '.join(spec)}) location {_quote_sql_string(root / folder)}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
