"""Write compressed Parquet using tasks small enough to sort in memory."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Spark sizes tasks by compressed bytes. A default 128 MB split holds millions of bars, gigabytes once decompressed.
TASK_LIMITS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
_lock = Lock()
_open_blocks = Counter()
_own_limits = {}


def write_compact(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Write ``df`` as Parquet to a new folder, with row groups sized for :func:`small_tasks`."""
    with small_tasks(df.sparkSession):
        df.write.options(**_OPTIONS).partitionBy(*partition_columns).parquet(path)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap the session's partition sizes at ``TASK_LIMITS``, restoring them when the last concurrent context exits."""
    with _lock:
        if not _open_blocks[spark]:
            _own_limits[spark] = {key: spark.conf.get(key) for key in TASK_LIMITS}
            for key, limit in _own_limits[spark].items():
                spark.conf.set(key, min(limit, TASK_LIMITS[key], key=_parse_byte_size))
        _open_blocks[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _open_blocks[spark] -= 1
            if not _open_blocks[spark]:
                del _open_blocks[spark]
                for key, limit in _own_limits.pop(spark).items():
                    spark.conf.set(key, limit)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
