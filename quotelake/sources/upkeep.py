"""Table maintenance: compact small files and find orphan folders."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Hashable, Sequence
from functools import lru_cache
from math import log

from quotelake.sources.database import Database
from quotelake.sources.files import Folder
from quotelake.sources.layout import DATA_DIR
from quotelake.sources.tables import Table

MERGE_FAN_IN = 16

_MAX_EXTRA_FILES = 4
_SMALL_FILE_BYTES = 2 << 20
_SMALL_FOLDER_BYTES = 1 << 20
_FULL_FOLDER_BYTES = 1 << 32


def compact_folders(database: Database) -> dict[str, int]:
    """Compact each partition that spans several folders, and return the reduction in folder count per table.

    The data is unchanged. Log and quarantine tables gain a folder with each load or update, so run this periodically.
    """
    removed_counts = {}
    for table in database.tables().values():
        if candidates := _find_compaction_candidates(
            _get_managed_folders(database, table), table.partition_of, 2
        ):
            removed_counts[table.name] = _compact(database, table, candidates)
    return removed_counts


def compact_size_tiered(database: Database, table: Table) -> None:
    """Compact a partition's folders once at least ``MERGE_FAN_IN`` share a size tier. The data is unchanged.

    Unlike :func:`compact_folders`, this is cheap enough to run after every append. Small folders never trigger the
    rewrite of a large one, and folders of 4 GB or more are skipped, so write amplification stays bounded.
    """

    def get_size_tier(folder: str) -> Hashable:
        size = max(_get_folder_size(database.folder, folder), _SMALL_FOLDER_BYTES)
        if size >= _FULL_FOLDER_BYTES:
            return folder
        return table.partition_of(folder), int(
            log(size / _SMALL_FOLDER_BYTES, MERGE_FAN_IN)
        )

    candidates = _find_compaction_candidates(
        _get_managed_folders(database, table), table.partition_of, MERGE_FAN_IN
    )
    if folders_to_compact := _find_compaction_candidates(
        candidates, get_size_tier, MERGE_FAN_IN
    ):
        _compact(database, table, folders_to_compact)


def find_fragmented_folders(
    database: Database, table: Table, folders: Sequence[str]
) -> list[str]:
    """Return the subset of ``folders`` whose partitions have too many files for their size."""
    file_counts = Counter(
        map(table.partition_of, database.read(table, folders).inputFiles())
    )
    sizes = Counter()
    for folder in folders:
        if file_counts[partition := table.partition_of(folder)] > _MAX_EXTRA_FILES:
            sizes[partition] += _get_folder_size(database.folder, folder)
    fragmented = {
        part
        for part, size in sizes.items()
        if file_counts[part] > _MAX_EXTRA_FILES + size // _SMALL_FILE_BYTES
    }
    return [folder for folder in folders if table.partition_of(folder) in fragmented]


def find_orphan_folders(database: Database) -> list[str]:
    """Return the folders that no table references. They can be expired once no job is running on the database."""
    referenced = {
        folder
        for table in database.tables().values()
        for folder in database.folders(table)
    }

    def list_leaves(folder: str) -> list[str]:
        children = [
            f"{folder}/{name}" for name in database.folder.names(folder) if "=" in name
        ]
        return [
            leaf
            for child in children
            for leaf in (
                [child] if child in referenced else list_leaves(child) or [child]
            )
        ]

    return [folder for folder in list_leaves(DATA_DIR) if folder not in referenced]


def _get_managed_folders(database: Database, table: Table) -> list[str]:
    return [
        folder
        for folder in database.folders(table)
        if folder.startswith(f"{DATA_DIR}/")
    ]


def _find_compaction_candidates(
    folders: Sequence[str], key_fn: Callable[[str], Hashable], min_count: int
) -> list[str]:
    """Group ``folders`` by ``key_fn`` and return those in groups of at least ``min_count``."""
    group_keys = list(map(key_fn, folders))
    folder_counts = Counter(group_keys)
    return [
        folder
        for folder, key in zip(folders, group_keys)
        if folder_counts[key] >= min_count
    ]


@lru_cache(maxsize=1 << 16)
def _get_folder_size(root: Folder, folder: str) -> int:
    """Return a folder's size in bytes. Written folders are immutable, so the result is safe to cache."""
    return root.size(folder)


def _compact(database: Database, table: Table, folders: Sequence[str]) -> int:
    """Rewrite ``folders`` as one folder per partition and return the reduction in folder count."""
    pending_write = database.write(
        table, database.read(table, folders).hint("rebalance")
    )
    database.publish(pending_write.superseding(folders))
    return len(folders) - len(pending_write.folders)
