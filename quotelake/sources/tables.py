"""Definitions of stored tables and their partitioning."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import StructType

# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A partition column. Its ``value`` is a SQL expression over the table's column ``source``."""

    name: str
    source: str
    value: str
    type: str = "date"

    def value_in(self, folder: str) -> str:
        """Extract this column's partition value from a folder path, or return an empty string if it is absent."""
        return folder.partition(f"/{self.name}=")[2].partition("/")[0]

    @classmethod
    def by_quarter(cls, column: str) -> Partitioning:
        return cls("quarter", column, f"trunc(cast({column} as date), 'quarter')")

    @classmethod
    def by_month(cls, column: str) -> Partitioning:
        return cls("month", column, f"trunc(cast({column} as date), 'month')")

    @classmethod
    def by_day(cls, column: str, name: str = "day") -> Partitioning:
        return cls(name, column, f"cast({column} as date)")

    @classmethod
    def by_hash(cls, column: str) -> Partitioning:
        """Partition by hash bucket. The number of buckets is configured per database."""
        return cls("bucket", column, f"pmod(xxhash64({column}), :buckets)", "bigint")


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` lists the primary key columns, if any."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partitions: tuple[Partitioning, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def with_buckets(self, num_buckets: int) -> Table:
        """Return a copy of the table with ``num_buckets`` substituted into its partition expressions."""
        specs = (
            replace(spec, value=spec.value.replace(":buckets", str(num_buckets)))
            for spec in self.partitions
        )
        return replace(self, partitions=tuple(specs))

    def partition_of(self, folder: str) -> tuple[str, ...]:
        return tuple(spec.value_in(folder) for spec in self.partitions)
