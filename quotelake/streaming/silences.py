"""Streaming freshness monitoring: detect gaps in which a symbol was not pulled for too long.

The state holds intervals of closely spaced pulls per table and symbol, rather than individual pulls. A new pull can
extend or merge intervals but never split them, so late and duplicate pulls need no special handling, and the state
grows with elapsed time rather than with data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.stamps import pull_time, time_bucket
from quotelake.operators.intervals import with_island_start
from quotelake.operators.relational import join_null_safe
from quotelake.plans.merge import write_recomputed_rows
from quotelake.quality.freshness import WARN_AFTER, freshness_status
from quotelake.sources.database import Database
from quotelake.sources.pruning import read_buckets
from quotelake.sources.scratch import materialize
from quotelake.sources.tables import Partitioning, Table
from quotelake.streaming.runner import start_stream

PULL_INTERVALS = Table(
    "pull_stretches",
    "table_name string, symbol string, first_pull timestamp_ntz, last_pull timestamp_ntz, next_pull timestamp_ntz",
    key=("table_name", "symbol", "first_pull"),
    partitions=(Partitioning.by_quarter("first_pull"), Partitioning.by_hash("symbol")),
)

_FEED_KEY = ["table_name", "symbol"]


def track_feed_gaps(
    pulls_df: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain ``pull_stretches`` from a stream of the unioned bronze tables, writing only what changed."""

    def merge_intervals(batch_df: DataFrame, _: int) -> None:
        incoming_df = materialize(
            batch_df.select(*_FEED_KEY, pull_time().alias("pulled_at"))
            .groupBy(*_FEED_KEY, time_bucket("pulled_at", WARN_AFTER).alias("cell"))
            .agg(
                F.min("pulled_at").alias("first_pull"),
                F.max("pulled_at").alias("last_pull"),
            )
            .filter("symbol is not null and first_pull is not null")
            .drop("cell")
        )
        stored_df = read_buckets(database, PULL_INTERVALS, incoming_df.select("symbol"))
        stale_df = join_null_safe(
            stored_df, incoming_df.select(*_FEED_KEY), _FEED_KEY, "semi"
        )
        combined_df = stale_df.drop("next_pull").unionByName(incoming_df)
        intervals_df = (
            with_island_start(
                combined_df, _FEED_KEY, "first_pull", "last_pull", WARN_AFTER
            )
            .groupBy(*_FEED_KEY, col("island_start").alias("first_pull"))
            .agg(F.max("last_pull").alias("last_pull"))
            .withColumn(
                "next_pull",
                lead("first_pull").over(
                    Window.partitionBy(*_FEED_KEY).orderBy("first_pull")
                ),
            )
        )
        database.publish(
            write_recomputed_rows(database, PULL_INTERVALS, stale_df, intervals_df)
        )

    pull_times_df = pulls_df.select(*_FEED_KEY, "ingested_at")
    return start_stream(
        pull_times_df,
        database,
        PULL_INTERVALS.name,
        merge_intervals,
        every,
        [PULL_INTERVALS],
    )


def get_feed_gaps(database: Database) -> DataFrame:
    """Return all gaps that exceed the warning threshold.

    The gap after a symbol's last pull is open, and is measured up to the latest pull in its table.
    """
    intervals_df = database.read(PULL_INTERVALS)
    latest_pulls_df = intervals_df.groupBy("table_name").agg(
        F.max("last_pull").alias("horizon")
    )
    gaps_df = intervals_df.join(latest_pulls_df, "table_name").selectExpr(
        *_FEED_KEY,
        "last_pull as silent_from",
        "coalesce(next_pull, horizon) as silent_until",
        "next_pull is null as is_open",
    )
    return gaps_df.withColumn(
        "severity", freshness_status("silent_from", "silent_until")
    ).filter("severity != 'pass'")
