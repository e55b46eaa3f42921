"""Run streaming queries that write to a database, and replay stored input tables through them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from quotelake.sources.database import Database
from quotelake.sources.files import Folder
from quotelake.sources.inputs import FILE_STREAM_OPTIONS, SCHEMAS
from quotelake.sources.parquet import write_compact
from quotelake.sources.scratch import create_scratch_folder, short_lived_scratch
from quotelake.sources.tables import Table
from quotelake.sources.upkeep import compact_size_tiered


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table's append-only Parquet folder as a stream with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **FILE_STREAM_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def start_stream(
    stream_df: DataFrame,
    database: Database,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
    tables_to_compact: Sequence[Table] = (),
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as a restart can replay the last batch.

    The checkpoint is stored in the database under ``name``, so a restarted query resumes. The query stops once it
    has processed all available data, unless ``every`` sets a trigger interval such as ``"1 minute"``. Size-tiered
    compaction runs on ``tables_to_compact`` after each batch to merge the small folders that accumulate.
    """

    def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            process_batch(batch_df, batch_id)
        for table in tables_to_compact:
            compact_size_tiered(database, table)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_and_compact).trigger(**trigger)
    return writer.start(checkpointLocation=database.folder / f"_streams/{name}")


def replay(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    start_job: Callable[[str], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay stored input tables through a streaming job in several batches, restarting the job for each one.

    ``start_job`` receives the input directory. Rows are assigned round-robin, so each batch spans the full time range
    of the input: most rows arrive late, and duplicates are spread across batches.
    """
    input_folder = Folder(spark, create_scratch_folder(spark))
    for name, df in inputs.items():
        batched_df = df.withColumn(
            "arrival", monotonically_increasing_id() % num_batches
        )
        write_compact(batched_df, input_folder / f"waiting/{name}", "arrival")
        input_folder.make(f"{name}.parquet")
    for batch_index in range(num_batches):
        for name in inputs:
            if input_folder.exists(
                staged_path := f"waiting/{name}/arrival={batch_index}"
            ):
                input_folder.move(staged_path, f"{name}.parquet/{batch_index}")
        start_job(input_folder.location).awaitTermination()
