"""Entry points that run the streaming jobs on a data directory, where each input table is an append-only folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.models.readers import read_dimension
from quotelake.sources.database import Database
from quotelake.sources.inputs import BRONZE_NAMES, Bronze
from quotelake.sources.scratch import materialize
from quotelake.streaming import requests, silences, warehouse
from quotelake.streaming.runner import read_stream


def _start_table_stream(
    job: Callable,
    name: str,
    data_dir: str,
    database: Database,
    every: str | None = None,
) -> StreamingQuery:
    return job(read_stream(database.spark, data_dir, name), database, every)


def follow_prices(
    data_dir: str,
    database: Database,
    every: str | None = None,
    dimension: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain the fact table against ``dimension``, which defaults to a snapshot of the company history at startup."""
    dimension = (
        materialize(read_dimension(database.spark, data_dir))
        if dimension is None
        else dimension
    )
    pulls_df = read_stream(database.spark, data_dir, "bronze_time_series_daily")
    return warehouse.maintain_fact(pulls_df, dimension, database, every)


def follow_both_logs(
    data_dir: str, database: Database, every: str | None = None
) -> StreamingQuery:
    """Track feed gaps in both bronze tables."""
    bronze = Bronze(
        *(
            read_stream(database.spark, data_dir, f"bronze_{name}")
            for name in BRONZE_NAMES
        )
    )
    return silences.track_feed_gaps(bronze.stacked(), database, every)


# Each job takes the data directory, a database and an optional trigger interval for running continuously.
STREAMING_JOBS: dict[str, Callable[..., StreamingQuery]] = {
    "files": partial(_start_table_stream, warehouse.ingest_raw_files, "raw_files"),
    "profiles": partial(
        _start_table_stream, warehouse.maintain_profiles, "bronze_overview"
    ),
    "history": partial(
        _start_table_stream, warehouse.maintain_company_history, "bronze_overview"
    ),
    "fact": follow_prices,
    "outcomes": partial(
        _start_table_stream, requests.monitor_outcomes, "api_responses"
    ),
    "runs": partial(_start_table_stream, requests.track_fetch_runs, "api_responses"),
    "pairs": partial(_start_table_stream, requests.track_pull_pairs, "api_responses"),
    "silences": follow_both_logs,
}
