"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.files import TemporaryFolder
from quotelake.sources.parquet import write_compact

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application or enclosing :func:`short_lived_scratch` exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if cleanup_stack := _cleanup.get():
        cleanup_stack.callback(folder.discard)
    return folder.location


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Streams must do this after each micro-batch."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so that it is computed only once.

    This truncates the lineage and survives executor loss. Unlike caching, it also gives downstream plans accurate
    size statistics, column pruning and filter pushdown. ``compact`` trades write time for smaller files.
    """
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark)}/rows"
    if compact:
        write_compact(df, folder)
    else:
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
