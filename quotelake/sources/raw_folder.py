"""The raw landing folder: one JSON file per pull, in one subfolder per vendor function.

Jobs see the folder as a table of ``path`` (relative, as on disk), ``modified_at`` and ``content``. Spark's built-in
file sources skip empty files and names that start with a dot or an underscore, and hold the whole listing on the
driver. This module instead uses tasks to list the paths into a table, then reads the files in parallel.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from hashlib import sha256
from itertools import batched
from math import ceil
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quotelake.sources.files import Folder
from quotelake.sources.inputs import BRONZE_NAMES
from quotelake.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILES_PER_TASK = 10_000
_CONCURRENT_REQUESTS = 16
_TEMP_FILE_PREFIX = ".draft-"
_MAX_NAME_LENGTH = 240


def read_raw_folder(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Read all files currently under ``raw_folder``. The result is empty if the folder is missing."""
    return read_raw_files(list_raw_folder(spark, raw_folder), raw_folder)


def list_raw_folder(spark: SparkSession, raw_folder: str) -> DataFrame:
    """List the ``path`` of every file, using one task per vendor function folder and one for everything else."""
    uri = _arrow_uri(Folder(spark, raw_folder))
    prefixes = [*(f"{name}/" for name in BRONZE_NAMES), ""]

    def list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)

        def walk(folder: str) -> Iterator[str]:
            for name, is_folder in _entries(filesystem, f"{root}/{folder}"):
                if not is_folder and not f"{folder}{name}".startswith(
                    _TEMP_FILE_PREFIX
                ):
                    yield os.fsencode(f"{folder}{name}").decode(errors="replace")
                elif is_folder and f"{folder}{name}/" not in prefixes:
                    yield from walk(f"{folder}{name}/")

        for prefix_index in (
            index for batch in batches for index in batch["id"].to_pylist()
        ):
            for paths in batched(walk(prefixes[prefix_index]), _FILES_PER_TASK):
                yield pa.record_batch({"path": paths})

    return spark.range(0, len(prefixes), 1, len(prefixes)).mapInArrow(
        list_paths, "path string"
    )


def read_raw_files(paths_df: DataFrame, raw_folder: str) -> DataFrame:
    """Read the files in ``paths_df``, fetching only the columns that a query uses.

    ``modified_at`` and ``content`` are null if a file no longer exists.
    """
    spark = paths_df.sparkSession
    uri = _arrow_uri(Folder(spark, raw_folder))
    listing_df = materialize(paths_df.select("path"))

    def make_batch_fetcher(
        fetch: Callable, return_type: pa.DataType
    ) -> Callable[[pa.Array], pa.Array]:
        def fetch_batch(names: pa.Array) -> pa.Array:
            filesystem, root = fs.FileSystem.from_uri(uri)
            results = _map_requests(
                filesystem,
                lambda name: fetch(filesystem, f"{root}/{name}"),
                names.to_pylist(),
            )
            return pa.array(results, return_type)

        return fetch_batch

    modified_at_udf = arrow_udf(
        make_batch_fetcher(_get_mtime_micros, pa.timestamp("us")), "timestamp_ntz"
    )
    content_udf = arrow_udf(make_batch_fetcher(_read_content, pa.binary()), "binary")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        ceil(listing_df.count() / _FILES_PER_TASK),
    )
    return listing_df.repartition(num_partitions, "path").select(
        "path",
        modified_at_udf("path").alias("modified_at"),
        content_udf("path").cast("string").alias("content"),
    )


def write_raw_files(files_df: DataFrame, raw_folder: str) -> int:
    """Write each row's ``content`` to ``<raw_folder>/<subfolder>/<file_name>`` and return the number of files.

    Spark's writers choose their own file names, so tasks write through Arrow's file systems instead. Each file is
    written atomically, and task retries are idempotent. A file name with a slash is nested one folder deeper;
    see :func:`name_on_disk` for how other special characters are handled.
    """
    uri = _arrow_uri(Folder(files_df.sparkSession, raw_folder))
    # Object store uploads are already atomic; other file systems need a temporary file and a rename.
    needs_rename = uri.startswith(("file:", "hdfs:", "viewfs:"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        create_folder = cache(filesystem.create_dir)

        def write_file(row: dict[str, str]) -> None:
            target_path = "/".join(
                [
                    root,
                    *map(
                        name_on_disk,
                        [row["subfolder"], *row["file_name"].split("/", 1)],
                    ),
                ]
            )
            create_folder(target_path.rpartition("/")[0])
            write_path = (
                f"{root}/{_TEMP_FILE_PREFIX}{uuid4().hex}"
                if needs_rename
                else target_path
            )
            with filesystem.open_output_stream(write_path, compression=None) as stream:
                stream.write(row["content"].encode())
            if needs_rename:
                filesystem.move(write_path, target_path)

        for batch in batches:
            yield pa.record_batch(
                {
                    "files": [
                        len(_map_requests(filesystem, write_file, batch.to_pylist()))
                    ]
                }
            )

    file_counts_df = files_df.select("subfolder", "file_name", "content").mapInArrow(
        write_partition, "files bigint"
    )
    return file_counts_df.agg(F.sum("files")).first()[0] or 0


def name_on_disk(name: str) -> str:
    """Encode ``name`` as a single, non-hidden path component that is valid on any file system.

    Special characters such as those in ``TSX:RY`` or ``.DJI`` are percent-encoded, and the middle of a very long
    name is replaced with a hash of the name. The envelope inside the file still has the exact symbol.
    """
    encoded = quote(name, safe=" ()^+")
    if encoded.startswith((".", "_")):
        encoded = f"%{ord(encoded[0]):02X}{encoded[1:]}"
    if len(encoded) > _MAX_NAME_LENGTH:
        encoded = f"{encoded[: _MAX_NAME_LENGTH // 3]}%%{sha256(encoded.encode()).hexdigest()}{encoded[-_MAX_NAME_LENGTH // 3 :]}"
    return encoded or "%%"


def _entries(system: fs.FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_folder)`` for each entry in ``folder``. Local file systems are listed lazily."""
    if system.get_file_info(folder.rstrip("/")).type != fs.FileType.Directory:
        return
    if isinstance(system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from ((entry.name, entry.is_dir()) for entry in entries)
    else:
        yield from (
            (entry.base_name, not entry.is_file)
            for entry in system.get_file_info(fs.FileSelector(folder))
        )


def _map_requests(system: fs.FileSystem, request_fn: Callable, items: Iterable) -> list:
    """Map ``request_fn`` over ``items``, preserving order. Remote requests are I/O-bound, so they run concurrently."""
    if isinstance(system, fs.LocalFileSystem):
        return list(map(request_fn, items))
    with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(request_fn, items))


def _get_mtime_micros(system: fs.FileSystem, path: str) -> int | None:
    mtime_ns = system.get_file_info(path).mtime_ns
    return None if mtime_ns is None else mtime_ns // 1000


def _read_content(system: fs.FileSystem, path: str) -> bytes | None:
    try:
        with system.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def _arrow_uri(folder: Folder) -> str:
    return quote(folder.location.replace("s3a://", "s3://", 1), safe=":/@")
