"""Usage reporting and request scheduling for the vendor's API quota."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, upper

from quotelake.functions.stamps import instant, micros_between
from quotelake.ingest.responses import deduplicate_requests
from quotelake.operators.latest import first_per_key
from quotelake.operators.ordered import with_running_total
from quotelake.operators.relational import with_group_totals
from quotelake.quality.freshness import get_watchlist_as_of, with_last_pulls
from quotelake.sources.inputs import Bronze

# The vendor's per-account rate limits, and a request interval that stays under the per-minute limit.
REQUESTS_PER_MINUTE = 5
REQUESTS_PER_DAY = 25
REQUEST_INTERVAL = timedelta(seconds=13)

_MINUTE_MICROS = 60_000_000
_SLICE_MICROS = 10 * _MINUTE_MICROS


def compute_quota_usage(
    responses: DataFrame,
    minute_limit: int = REQUESTS_PER_MINUTE,
    daily_limit: int = REQUESTS_PER_DAY,
) -> DataFrame:
    """Compute each account's daily usage against both rate limits. Load is the trailing 60-second request count.

    To avoid skew from busy accounts, requests are partitioned into ten-minute slices, each overlapping the previous
    one by a minute. Load is computed as the difference of two running totals, which takes linear time regardless
    of how many requests fall within a minute.
    """
    request_counts = (
        deduplicate_requests(responses)
        .groupBy("account_id", "requested_at")
        .agg(
            count("*").alias("requests"),
            expr("count_if(outcome = 'rate_limit') as rate_limited"),
        )
        .withColumn(
            "micros", micros_between("timestamp_ntz '0001-01-01'", "requested_at")
        )
        .withColumn(
            "slice",
            expr(
                f"explode(sequence(micros div {_SLICE_MICROS}, (micros + {_MINUTE_MICROS}) div {_SLICE_MICROS}))"
            ),
        )
    )
    slice_window = Window.partitionBy("account_id", "slice").orderBy("micros")
    running_total = F.sum("requests").over(
        slice_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    lagged_total = F.sum("requests").over(
        slice_window.rangeBetween(Window.unboundedPreceding, -_MINUTE_MICROS)
    )
    return (
        request_counts.withColumn(
            "load", running_total - coalesce(lagged_total, lit(0))
        )
        .filter(f"slice = micros div {_SLICE_MICROS}")
        .groupBy("account_id", expr("cast(requested_at as date) as request_date"))
        .agg(
            expr("sum(requests) as requests"),
            expr("max(load) as peak_load"),
            expr(f"sum(if(load > {minute_limit}, requests, 0)) as over_minute_limit"),
            expr(f"greatest(sum(requests) - {daily_limit}, 0) as over_day_limit"),
            expr("sum(rate_limited) as rate_limited"),
        )
    )


def schedule_due_requests(
    watchlist: DataFrame,
    bronze: Bronze,
    as_of: datetime,
    daily_limit: int = REQUESTS_PER_DAY,
) -> DataFrame:
    """Schedule requests to refresh every stale watchlist symbol without exceeding the quota.

    A symbol on multiple watchlists is assigned only to the account with the smallest watchlist. Each account's
    requests start at ``as_of``, stalest first, ``REQUEST_INTERVAL`` apart. Requests beyond the daily limit roll
    over to the next 24-hour period.
    """
    sized_watchlists = with_group_totals(
        get_watchlist_as_of(watchlist, as_of),
        ["account_id"],
        count("*").alias("list_length"),
    )
    assignments = first_per_key(
        sized_watchlists, ["symbol"], ["list_length", "account_id"]
    ).select("symbol", "account_id")
    due_requests = with_last_pulls(assignments, bronze, as_of).filter(
        "status != 'pass'"
    )
    ranked_requests = with_running_total(
        due_requests, ["account_id"], ["last_pull", "symbol", "table_name"], lit(1)
    )
    day_offset, slot_index = (
        expr(f"(running_total - 1) {operator} {daily_limit}")
        for operator in ("div", "%")
    )
    return ranked_requests.select(
        "account_id",
        (
            instant(as_of)
            + day_offset * lit(timedelta(days=1))
            + slot_index * lit(REQUEST_INTERVAL)
        ).alias("request_at"),
        "symbol",
        upper("table_name").alias("function"),
        "last_pull",
        "status",
    )
