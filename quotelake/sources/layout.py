"""Database storage layout: standard partitioned Parquet under ``data/write=<id>/table=<name>/``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from quotelake.operators.relational import shuffle_with_narrow_decimals, union_all
from quotelake.session import create_report_df
from quotelake.sources.files import Folder
from quotelake.sources.parquet import write_compact
from quotelake.sources.tables import Table

DATA_DIR = "data"


def write_folders(
    root: Folder,
    tables: Sequence[Table],
    df: DataFrame,
    target_table: Column,
    grouped: bool = False,
) -> list[list[str]]:
    """Write each row to the table named by ``target_table``, and return each table's new folders."""
    partition_cases = defaultdict(list)
    for table in tables:
        for partition in table.partitions:
            partition_cases[partition.name].append(
                when(target_table == table.name, F.expr(partition.value))
            )
    partition_exprs = {
        "table": target_table,
        **{name: coalesce(*cases) for name, cases in partition_cases.items()},
    }
    columns = dict.fromkeys(column for table in tables for column in table.columns)
    output_df = df.select(
        *columns, *(expr.alias(name) for name, expr in partition_exprs.items())
    )
    if partition_cases:
        output_df = output_df if grouped else _rebalance(output_df, *partition_cases)
        # The writer sorts by partition anyway. Also sorting by key clusters similar values and improves compression.
        output_df = output_df.sortWithinPartitions(
            *partition_exprs,
            *dict.fromkeys(key for table in tables for key in table.key),
        )
    folder = f"{DATA_DIR}/write={uuid4().hex}"
    write_compact(output_df, root / folder, *partition_exprs)
    return [
        root.partition_folders(f"{folder}/table={table.name}", len(partition_cases))
        for table in tables
    ]


def repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Repartition ``df`` the same way :func:`write_folders` does."""
    output_df = df.selectExpr(*get_column_expressions(table, ()))
    return _rebalance(
        output_df, *(partition.name for partition in table.partitions)
    ).select(*table.columns)


def read_folders(
    spark: SparkSession, root: Folder, table: Table, folders: Sequence[str]
) -> DataFrame:
    """Read ``folders``, including the table's partition columns to allow partition pruning."""
    scans = []
    for levels, group_folders in group_by_partition_levels(folders).items():
        partition_fields = [
            f"{partition.name} {partition.type}"
            for partition in table.partitions
            if partition.name in levels
        ]
        reader = spark.read.schema(
            ", ".join([table.schema, "write string", *partition_fields])
        )
        reader = (
            reader.option("basePath", root / DATA_DIR)
            if levels
            else reader.option("recursiveFileLookup", True)
        )
        scans.append(
            reader.parquet(*(root / folder for folder in group_folders)).selectExpr(
                *get_column_expressions(table, levels)
            )
        )
    return union_all(
        scans
        or [
            create_report_df(spark, [], table.schema).selectExpr(
                *get_column_expressions(table, ())
            )
        ]
    )


def group_by_partition_levels(
    folders: Sequence[str],
) -> dict[tuple[str, ...], list[str]]:
    """Group folders by the partition column names in their paths. External folders are grouped under ``()``."""
    folders_by_levels = defaultdict(list)
    for folder in folders:
        top_dir, *levels = folder.split("/")
        folders_by_levels[
            (
                tuple(level.partition("=")[0] for level in levels)
                if top_dir == DATA_DIR
                else ()
            )
        ].append(folder)
    return folders_by_levels


def get_column_expressions(table: Table, levels: Sequence[str]) -> list[str]:
    """Return SQL expressions for a table's data and partition columns, deriving partition columns not in ``levels``."""
    partition_exprs = (
        (
            partition.name
            if partition.name in levels
            else f"{partition.value} as {partition.name}"
        )
        for partition in table.partitions
    )
    return [*(f"`{column}`" for column in table.columns), *partition_exprs]


def _rebalance(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance so that each small partition goes to a single task and large ones are split across tasks."""
    return shuffle_with_narrow_decimals(
        df, lambda narrowed_df: narrowed_df.hint("rebalance", *partition_columns)
    )
