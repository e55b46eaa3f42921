"""Atomic commits on plain Parquet: data is written to new folders first, then published.

A small versioned manifest lists each table's folders, and publishing creates the next manifest version. Readers
never see partial writes, and multi-table changes are atomic. To use a transactional table format instead, replace
only this module.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import lru_cache, partial
from threading import RLock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quotelake.session import run_concurrently
from quotelake.sources import catalog, layout
from quotelake.sources.files import Folder
from quotelake.sources.parquet import small_tasks
from quotelake.sources.scratch import create_scratch_folder
from quotelake.sources.tables import Partitioning, Table

DEFAULT_BUCKETS = 8

_MANIFEST_DIR = "_listings"
_INPUT_BYTES_PER_BUCKET = 1 << 30
_MAX_SCRATCH_BUCKETS = 1024


@dataclass(frozen=True)
class PendingWrite:
    """An uncommitted write: its new data folders, and the existing folders they will replace."""

    table: Table
    folders: Sequence[str]
    supersedes: Collection[str] = ()

    def superseding(self, folders: Collection[str]) -> PendingWrite:
        return replace(self, supersedes=frozenset(folders))

    def applied_to(self, folders: Sequence[str]) -> list[str]:
        if not set(folders).issuperset(self.supersedes):
            raise RuntimeError(
                f"{self.table.name} was rewritten by another job in the meantime"
            )
        return [
            *(folder for folder in folders if folder not in self.supersedes),
            *self.folders,
        ]


class Database:
    """A set of tables under one root folder. Writes are thread-safe, but only one process may write at a time.

    If ``name`` is given, the database is created in the session catalog if needed, and each published table
    can be queried as ``name.table``. ``buckets`` applies only to a new database and is stored in the manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        if buckets < 1:
            raise ValueError("a database needs at least one bucket")
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, location)
        self._lock, self._exposed = RLock(), {}
        # Data folders are immutable, so cache scans to avoid repeated file listing.
        self._scan = lru_cache(maxsize=16)(
            partial(layout.read_folders, spark, self.folder)
        )
        self._listing = {"number": 0, "buckets": buckets, "tables": {}, "marks": {}}
        if manifest_files := self.folder.names(_MANIFEST_DIR):
            self._listing = json.loads(
                self.folder.read_text(f"{_MANIFEST_DIR}/{manifest_files[-1]}")
            )
        self.buckets: int = self._listing["buckets"]
        if name:
            catalog.create_database(spark, name, self.folder)
            self._expose()

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        name: str | None = None,
        *,
        sized_for: str | None = None,
    ) -> Database:
        """Create a temporary database that lasts until the application exits. ``name`` gets a unique suffix.

        If ``sized_for`` is set to an input folder, allocate one hash bucket per gigabyte of data in it.
        """
        buckets = (
            1 + Folder(spark, sized_for).size() // _INPUT_BYTES_PER_BUCKET
            if sized_for
            else DEFAULT_BUCKETS
        )
        unique_name = name and f"{name}_{uuid4().hex[:12]}"
        return cls(
            spark,
            create_scratch_folder(spark),
            unique_name,
            min(buckets, _MAX_SCRATCH_BUCKETS),
        )

    def has(self, table: Table) -> bool:
        return table.name in self._current()["tables"]

    def tables(self) -> dict[str, Table]:
        """Return the published tables by name, with their schemas and partition columns."""
        return {
            name: Table(
                name,
                entry["schema"],
                partitions=tuple(
                    Partitioning(*partition) for partition in entry["partitions"]
                ),
            )
            for name, entry in self._current()["tables"].items()
        }

    def mark(self, name: str, default: int = 0) -> int:
        """Return a progress marker that was committed atomically with the data it tracks."""
        return self._current()["marks"].get(name, default)

    def folders(
        self, table: Table, pending_writes: Sequence[PendingWrite] = ()
    ) -> list[str]:
        """Return a table's published folders, with any ``pending_writes`` applied."""
        folders = self._current()["tables"].get(table.name, {}).get("folders", [])
        for write in pending_writes:
            folders = (
                write.applied_to(folders) if write.table.name == table.name else folders
            )
        return folders

    def read(self, table: Table, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current snapshot, or only the given ``folders``. Later writes don't affect the result.

        Partition columns are omitted from the output, but filters can still reference them for partition pruning.
        """
        partitions = table.partitions or self.tables().get(table.name, table).partitions
        bucketed_table = replace(table, partitions=partitions).with_buckets(
            self.buckets
        )
        return self._scan(
            bucketed_table, tuple(self.folders(table) if folders is None else folders)
        ).select(*table.columns)

    def bucket_of(self, table: Table) -> Column:
        """Return the hash bucket expression for a table partitioned by period and bucket."""
        _, bucket = table.with_buckets(self.buckets).partitions
        return expr(bucket.value)

    def group(self, table: Table, df: DataFrame) -> DataFrame:
        """Shuffle ``df`` by the table's partition columns so it can be written with already ``grouped`` rows."""
        return layout.repartition_for_write(table.with_buckets(self.buckets), df)

    def write(self, table: Table, df: DataFrame, grouped: bool = False) -> PendingWrite:
        """Write ``df`` to new folders of ``table`` without publishing them.

        Set ``grouped`` to skip the shuffle when each task already holds rows for only a few table partitions.
        """
        return self.write_routed([table], df, lit(table.name), grouped)[0]

    def write_routed(
        self,
        tables: Sequence[Table],
        df: DataFrame,
        target_table: Column,
        grouped: bool = False,
    ) -> list[PendingWrite]:
        """Write to multiple tables in one pass, routing each row to the table named by ``target_table``."""
        bucketed_tables = [table.with_buckets(self.buckets) for table in tables]
        with small_tasks(self.spark):
            return list(
                map(
                    PendingWrite,
                    bucketed_tables,
                    layout.write_folders(
                        self.folder, bucketed_tables, df, target_table, grouped
                    ),
                )
            )

    def replacing(self, write: PendingWrite) -> PendingWrite:
        """Return ``write`` as a full table overwrite. Writes append by default."""
        return write.superseding(self.folders(write.table))

    def publish(
        self, *writes: PendingWrite, marks: Mapping[str, int] | None = None
    ) -> None:
        """Atomically commit the writes and progress markers."""
        with self._lock:
            old_manifest = self._current()
            published_tables = self.tables()
            table_entries = dict(old_manifest["tables"])
            for table in (write.table for write in writes):
                partitions = [
                    astuple(partition)
                    for partition in table.partitions
                    or published_tables.get(table.name, table).partitions
                ]
                folders = self.folders(table, writes)
                table_entries[table.name] = {
                    "schema": table.schema,
                    "partitions": partitions,
                    "folders": folders,
                }
            new_manifest = {
                **old_manifest,
                "number": old_manifest["number"] + 1,
                "tables": table_entries,
                "marks": {**old_manifest["marks"], **(marks or {})},
            }
            self.folder.write_text(
                _manifest_path(new_manifest["number"]),
                json.dumps(new_manifest, indent=1),
            )
            self._listing = new_manifest
            if self.name:
                self._expose()

    def publish_all(self, *writers: Callable[[], PendingWrite]) -> None:
        """Run the writers concurrently and publish their writes in a single commit."""
        self.publish(*run_concurrently(self.spark, *writers))

    def save(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. If ``table`` is a name, its schema is taken from ``df``."""
        if isinstance(table, str):
            table = Table(
                table,
                ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes),
            )
        self.publish(self.replacing(self.write(table, df)))
        return self.read(table)

    def adopt(self, paths: Mapping[Table, str]) -> None:
        """Create writable shallow clones of existing Parquet data. The source files are never copied or modified."""
        writes = (
            PendingWrite(table, [Folder(self.spark, path).location])
            for table, path in paths.items()
        )
        self.publish(*map(self.replacing, writes))

    def _current(self) -> dict:
        with self._lock:
            while self.folder.exists(
                next_path := _manifest_path(self._listing["number"] + 1)
            ):
                self._listing = json.loads(self.folder.read_text(next_path))
            return self._listing

    def _expose(self) -> None:
        folders_by_table = {
            table: self.folders(table) for table in self.tables().values()
        }
        register_view = partial(
            catalog.expose_table, self.spark, self.name, self.folder
        )
        changed_tables = (
            table
            for table, folders in folders_by_table.items()
            if folders != self._exposed.get(table)
        )
        steps = (
            partial(
                register_view,
                table,
                folders_by_table[table],
                set(self._exposed.get(table, ())),
            )
            for table in changed_tables
        )
        run_concurrently(self.spark, *steps)
        self._exposed = folders_by_table


def _manifest_path(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:012d}.json"
