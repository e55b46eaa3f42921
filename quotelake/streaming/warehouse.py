"""Streaming jobs that maintain bronze and the models by applying the incremental batch jobs to each micro-batch."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.ingest.bronze import (
    APPENDED_PATHS,
    BRONZE_TABLES,
    FILE_QUARANTINE,
    append_new_files,
    write_files,
)
from quotelake.models import tables
from quotelake.models.fact import with_company
from quotelake.models.prices import BAR_VALUE_COLUMNS, parse_bars
from quotelake.models.screening import accepted
from quotelake.models.tables import (
    FCT_DAILY_PRICES,
    STG_DAILY_PRICES,
    STG_DAILY_PRICES_QUARANTINE,
)
from quotelake.plans.incremental import (
    merge_company_history,
    upsert_profiles,
    write_rejects,
)
from quotelake.plans.merge import write_upsert
from quotelake.sources.database import Database
from quotelake.sources.scratch import materialize
from quotelake.streaming.runner import start_stream

# The streamed fact table also stores each bar's pull time, so an older pull cannot overwrite a newer one.
STREAMED_FACT = replace(
    STG_DAILY_PRICES,
    name="fct_daily_prices_live",
    schema=f"{FCT_DAILY_PRICES.schema}, ingested_at_ts timestamp_ntz",
)


def ingest_raw_files(
    files: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Append each incoming raw file to bronze or the quarantine table exactly once."""
    stream_name = "raw_to_bronze"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > database.mark(stream_name, -1):
            database.publish(
                *write_files(database, batch_df), marks={stream_name: batch_id}
            )

    return start_stream(
        files,
        database,
        stream_name,
        append_batch,
        every,
        [*BRONZE_TABLES, FILE_QUARANTINE],
    )


def watch_raw_folder(
    raw_folder: str, database: Database, every: str | None = None
) -> StreamingQuery:
    """Poll ``raw_folder`` and append each new file to bronze or the quarantine table exactly once.

    The rate source only triggers the polling. Each micro-batch lists files with the same reader as the batch loads,
    so both see the same files, and ingested paths are tracked in a table rather than in memory.
    """
    trigger_df = (
        database.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )

    def poll_folder(_batch_df: DataFrame, _: int) -> None:
        append_new_files(database, raw_folder)

    return start_stream(
        trigger_df,
        database,
        "raw_folder",
        poll_folder,
        every,
        [*BRONZE_TABLES, FILE_QUARANTINE, APPENDED_PATHS],
    )


def maintain_profiles(
    overview: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain ``stg_overview`` from a stream of bronze profile pulls."""
    output_tables = [tables.STG_OVERVIEW, tables.STG_OVERVIEW_QUARANTINE]

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_profiles(database, batch_df)

    return start_stream(
        overview, database, "profiles", upsert_batch, every, output_tables
    )


def maintain_company_history(
    overview: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain the company dimension, recomputing a ticker's history when one of its pulls arrives late."""
    output_tables = [
        tables.DIM_COMPANY,
        tables.COMPANY_PULLS,
        tables.DIM_COMPANY_QUARANTINE,
    ]

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_company_history(database, batch_df)

    return start_stream(
        overview, database, "history", merge_batch, every, output_tables
    )


def maintain_fact(
    prices_df: DataFrame,
    dimension: DataFrame,
    database: Database,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert bars from a stream of price pulls into ``fct_daily_prices_live``, joined to a static ``dimension``."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        parsed_df = materialize(parse_bars(batch_df), compact=True)
        valid_df = accepted(parsed_df).select(*STG_DAILY_PRICES.columns)
        join_company = partial(
            with_company, dimension=dimension, bucket=database.bucket_of(STREAMED_FACT)
        )
        database.publish_all(
            lambda: write_upsert(
                database,
                STREAMED_FACT,
                valid_df,
                "ingested_at_ts",
                BAR_VALUE_COLUMNS,
                join_company,
            ),
            lambda: write_rejects(database, parsed_df, STG_DAILY_PRICES_QUARANTINE),
        )

    return start_stream(
        prices_df,
        database,
        "fact",
        upsert_batch,
        every,
        [STREAMED_FACT, STG_DAILY_PRICES_QUARANTINE],
    )
