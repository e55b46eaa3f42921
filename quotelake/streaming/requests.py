"""Streaming jobs that monitor the fetch job's request log.

A watermark would bound the state of these jobs by dropping late rows. Instead, each job stores the requests in a narrow
table partitioned by day, and each micro-batch reads and recomputes only the days around its own requests.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.stamps import time_bucket
from quotelake.ingest.responses import classify_responses, deduplicate_requests
from quotelake.operators.intervals import with_island_start
from quotelake.operators.relational import join_null_safe
from quotelake.plans.merge import append_missing_rows
from quotelake.sources.database import Database
from quotelake.sources.pruning import get_affected_partitions, get_affected_folders
from quotelake.sources.scratch import materialize
from quotelake.sources.tables import Partitioning, Table
from quotelake.streaming.runner import start_stream

MAX_SESSION_GAP = timedelta(minutes=5)
MAX_PAIR_DELAY = timedelta(seconds=60)

_BY_ACCOUNT = Partitioning.by_hash("account_id")
_BY_DAY_AND_ACCOUNT = (Partitioning.by_day("requested_at"), _BY_ACCOUNT)

HOURLY_OUTCOMES = Table(
    "hourly_outcomes",
    "hour_start timestamp_ntz, function string, outcome string, requests bigint, body_bytes bigint",
    key=("hour_start", "function", "outcome"),
    partitions=(Partitioning.by_day("hour_start"),),
)
COUNTED_REQUESTS = Table(
    "counted_requests",
    "request_id bigint, hour_start timestamp_ntz, function string, outcome string, body_bytes bigint",
    key=("request_id",),
    partitions=HOURLY_OUTCOMES.partitions,
)
FETCH_RUNS = Table(
    "fetch_runs",
    "account_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "requests bigint, symbols bigint, failed bigint",
    key=("account_id", "started_at"),
    partitions=(
        Partitioning.by_day("started_at"),
        Partitioning.by_day("ended_at", "last_day"),
        _BY_ACCOUNT,
    ),
)
PULL_PAIRS = Table(
    "pull_pairs",
    "price_request_id bigint, account_id bigint, symbol string, requested_at timestamp_ntz, "
    "overview_request_id bigint, overview_requested_at timestamp_ntz",
    key=("price_request_id",),
    partitions=_BY_DAY_AND_ACCOUNT,
)
RUN_REQUESTS = Table(
    "fetch_run_requests",
    "request_id bigint, account_id bigint, requested_at timestamp_ntz, function string, symbol string, outcome string",
    partitions=_BY_DAY_AND_ACCOUNT,
)
PAIR_REQUESTS = replace(RUN_REQUESTS, name="pull_pair_requests")

_PAIR_KEY = ["account_id", "symbol"]


def monitor_outcomes(
    responses: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_outcomes``: deduplicated request and byte counts per hour, function and outcome.

    Duplicates of a request share its timestamp, so each batch is deduplicated only against its own day partitions.
    """
    hour_start_expr = "cast(concat(left(cast(requested_at as string), 13), ':00:00') as timestamp_ntz) as hour_start"
    body_bytes_expr = "bigint(coalesce(octet_length(body), 0)) as body_bytes"

    def update_counts(batch_df: DataFrame, _: int) -> None:
        incoming_df = classify_responses(batch_df).selectExpr(
            "request_id", hour_start_expr, "function", "outcome", body_bytes_expr
        )
        requests_write = append_missing_rows(
            database, COUNTED_REQUESTS, materialize(incoming_df)
        )
        new_df = (
            database.read(COUNTED_REQUESTS, requests_write.folders)
            .withColumn("requests", lit(1))
            .drop("request_id")
        )
        affected_folders = get_affected_folders(database, HOURLY_OUTCOMES, new_df)
        grouped = (
            database.read(HOURLY_OUTCOMES, affected_folders)
            .unionByName(new_df)
            .groupBy(*HOURLY_OUTCOMES.key)
        )
        totals_df = grouped.agg(
            *(F.sum(column).alias(column) for column in ("requests", "body_bytes"))
        )
        database.publish(
            requests_write,
            database.write(HOURLY_OUTCOMES, totals_df).superseding(affected_folders),
        )

    return start_stream(
        responses,
        database,
        HOURLY_OUTCOMES.name,
        update_counts,
        every,
        [COUNTED_REQUESTS],
    )


def fetch_runs(requests: DataFrame) -> DataFrame:
    """Sessionize each account's deduplicated requests into runs, splitting on gaps longer than ``MAX_SESSION_GAP``."""
    bucketed_df = requests.withColumn(
        "cell", time_bucket("requested_at", MAX_SESSION_GAP)
    )
    bucket_bounds_df = bucketed_df.groupBy("account_id", "cell").agg(
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")
    )
    run_starts_df = with_island_start(
        bucket_bounds_df, ["account_id"], "first_at", "last_at", MAX_SESSION_GAP
    )
    return (
        bucketed_df.join(run_starts_df, ["account_id", "cell"])
        .groupBy("account_id", col("island_start").alias("started_at"))
        .agg(
            F.max("requested_at").alias("ended_at"),
            count("*").alias("requests"),
            count_distinct("symbol").alias("symbols"),
            expr("count_if(outcome != 'ok') as failed"),
        )
    )


def track_fetch_runs(
    responses: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain ``fetch_runs``. A late request may extend an existing run or merge two runs."""

    def recompute_runs(batch_df: DataFrame, _: int) -> None:
        incoming_df = materialize(deduplicate_requests(batch_df))
        lookup_scope = _RecomputeScope(
            database,
            _spans(incoming_df, ["account_id"], MAX_SESSION_GAP),
            ["account_id"],
        )
        spans_df = (
            join_null_safe(
                database.read(FETCH_RUNS, lookup_scope.folders(FETCH_RUNS)),
                lookup_scope.spans,
                ["account_id"],
            )
            .filter("ended_at >= since and started_at <= until")
            .groupBy("account_id")
            .agg(F.min("started_at").alias("since"), F.max("ended_at").alias("until"))
        )
        scope = _RecomputeScope(database, materialize(spans_df), ["account_id"])
        requests_df = scope.requests(RUN_REQUESTS, incoming_df)
        affected_folders = scope.folders(FETCH_RUNS)
        runs_df = scope.outside(
            database.read(FETCH_RUNS, affected_folders), "started_at"
        ).unionByName(fetch_runs(requests_df))
        database.publish_all(
            lambda: database.write(FETCH_RUNS, runs_df).superseding(affected_folders),
            lambda: database.write(RUN_REQUESTS, requests_df.filter("is_new")),
        )

    return start_stream(
        responses, database, FETCH_RUNS.name, recompute_runs, every, [RUN_REQUESTS]
    )


def pull_pairs(requests: DataFrame) -> DataFrame:
    """Pair each price request with the first profile request for its account and symbol within ``MAX_PAIR_DELAY``.

    This forward as-of match uses a window instead of a range join. Both request types are sorted together per time
    bucket, with profile requests also copied into the previous bucket, and each price request takes the next
    profile request in its bucket.
    """
    bucket = time_bucket("requested_at", MAX_PAIR_DELAY)
    is_profile = col("function") == "OVERVIEW"
    bucketed_df = requests.filter(
        is_profile | (col("function") == "TIME_SERIES_DAILY")
    ).withColumns(
        {
            "cell": explode(
                when(is_profile, array(bucket - 1, bucket)).otherwise(array(bucket))
            ),
            "profile": when(is_profile, struct("requested_at", "request_id")),
        }
    )
    lookahead_window = Window.partitionBy(*_PAIR_KEY, "cell").orderBy(
        desc("requested_at")
    )
    is_within_max_delay = col("partner.requested_at") <= col("requested_at") + lit(
        MAX_PAIR_DELAY
    )
    return (
        bucketed_df.withColumn("partner", F.min("profile").over(lookahead_window))
        .filter(~is_profile)
        .withColumn("partner", when(is_within_max_delay, col("partner")))
        .selectExpr(
            "request_id as price_request_id",
            *_PAIR_KEY,
            "requested_at",
            "partner.request_id as overview_request_id",
            "partner.requested_at as overview_requested_at",
        )
    )


def track_pull_pairs(
    responses: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain ``pull_pairs`` from successful requests, regardless of which side of a pair arrives first."""

    def recompute_pairs(batch_df: DataFrame, _: int) -> None:
        incoming_df = materialize(
            deduplicate_requests(batch_df).filter("outcome = 'ok'")
        )
        spans_df = _spans(incoming_df, _PAIR_KEY, MAX_PAIR_DELAY)
        lookup_scope = _RecomputeScope(database, spans_df, _PAIR_KEY)
        requests_df = lookup_scope.requests(PAIR_REQUESTS, incoming_df)
        # Price requests after the latest incoming request keep their match, which may be outside the lookup scope.
        update_scope = _RecomputeScope(
            database,
            spans_df.withColumn("until", col("until") - lit(MAX_PAIR_DELAY)),
            _PAIR_KEY,
        )
        affected_folders = lookup_scope.folders(PULL_PAIRS)
        pairs_df = update_scope.outside(
            database.read(PULL_PAIRS, affected_folders)
        ).unionByName(update_scope.inside(pull_pairs(requests_df)))
        database.publish_all(
            lambda: database.write(PULL_PAIRS, pairs_df).superseding(affected_folders),
            lambda: database.write(PAIR_REQUESTS, requests_df.filter("is_new")),
        )

    return start_stream(
        responses, database, PULL_PAIRS.name, recompute_pairs, every, [PAIR_REQUESTS]
    )


def _spans(requests: DataFrame, keys: list[str], margin: timedelta) -> DataFrame:
    return requests.groupBy(*keys).agg(
        (F.min("requested_at") - lit(margin)).alias("since"),
        (F.max("requested_at") + lit(margin)).alias("until"),
    )


@dataclass
class _RecomputeScope:
    """The time ranges that a micro-batch must recompute: one span from ``since`` to ``until`` per key."""

    database: Database
    spans: DataFrame
    keys: list[str]

    @cached_property
    def days_by_bucket(self) -> dict[str, list[str]]:
        """The days covered by the spans, keyed by account hash bucket."""
        days_expr = "explode(sequence(cast(since as date), cast(until as date))) as requested_at"
        covered_days = defaultdict(list)
        for day, bucket in get_affected_partitions(
            self.database, RUN_REQUESTS, self.spans.selectExpr("account_id", days_expr)
        ):
            covered_days[bucket].append(day)
        return covered_days

    def folders(self, table: Table) -> list[str]:
        """Return the folders in scope. ``table`` must be partitioned by day (or start and end day), then by account."""

        def is_in_scope(folder: str) -> bool:
            *days, bucket = table.partition_of(folder)
            return any(
                days[0] <= day <= days[-1]
                for day in self.days_by_bucket.get(bucket, ())
            )

        return list(filter(is_in_scope, self.database.folders(table)))

    def inside(self, df: DataFrame, time_col: str = "requested_at") -> DataFrame:
        joined_df = join_null_safe(df, self.spans, self.keys)
        return joined_df.filter(f"{time_col} between since and until").select(
            *df.columns
        )

    def outside(self, df: DataFrame, time_col: str = "requested_at") -> DataFrame:
        joined_df = join_null_safe(df, self.spans, self.keys, "left")
        return joined_df.filter(
            f"({time_col} between since and until) is not true"
        ).select(*df.columns)

    def requests(self, table: Table, incoming_df: DataFrame) -> DataFrame:
        """Union and deduplicate the incoming and in-scope stored requests; ``is_new`` marks those not yet stored."""
        stored_df = self.inside(self.database.read(table, self.folders(table)))
        combined_df = stored_df.withColumn("is_new", lit(False)).unionByName(
            incoming_df.withColumn("is_new", lit(True))
        )
        return materialize(
            combined_df.groupBy(*table.columns).agg(F.every("is_new").alias("is_new"))
        )
