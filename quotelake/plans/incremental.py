"""Incrementally update stored models from new pulls, without rescanning bronze.

After each step, a model matches a full build over the old and new pulls combined. Late-arriving and duplicate pulls
are supported. Each step is idempotent and publishes its tables atomically, so it is safe to interrupt or rerun.
Reads are pruned to the hash buckets of the incoming symbols and to the time partitions they can affect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from quotelake.ingest.bronze import FILE_QUARANTINE
from quotelake.ingest.envelopes import bronze_rows, parse_loadable_files
from quotelake.models import companies, tables
from quotelake.models.fact import join_prices_to_dimension
from quotelake.models.prices import BAR_VALUE_COLUMNS, parse_bars
from quotelake.models.screening import accepted, get_rejected_rows
from quotelake.models.tables import (
    COMPANY_PULLS,
    DIM_COMPANY,
    FCT_DAILY_PRICES,
    STG_DAILY_PRICES,
    STG_OVERVIEW,
)
from quotelake.operators.changes import compute_changes
from quotelake.operators.key_filter import split_by_keys
from quotelake.operators.point_in_time import EPOCH
from quotelake.operators.relational import join_null_safe, union_all
from quotelake.plans.build import FACT_STALE, is_fact_current, is_lenient
from quotelake.plans.merge import (
    write_changes,
    append_missing_rows,
    write_recomputed_rows,
    write_upsert,
)
from quotelake.session import run_concurrently
from quotelake.sources.database import Database, PendingWrite
from quotelake.sources.inputs import BRONZE_NAMES, Bronze
from quotelake.sources.pruning import read_buckets, read_since
from quotelake.sources.scratch import materialize
from quotelake.sources.tables import Table

FACT_CHANGE_FEED = Table(
    "fct_daily_prices_changes", f"{FCT_DAILY_PRICES.schema}, action string, refresh int"
)

_REFRESH_MARKER = "fact_refresh"


class NeedsFullBuildError(RuntimeError):
    """Raised when a stored model is incomplete or stale and an incremental update cannot repair it."""


def ingest_new_files(
    database: Database, files: DataFrame, folders: tuple[str, ...] = BRONZE_NAMES
) -> Bronze:
    """Parse the raw files in ``folders`` into new pulls, quarantining malformed and incomplete files."""
    parsed_files = materialize(parse_loadable_files(files, folders), compact=True)
    database.publish(
        append_missing_rows(
            database, FILE_QUARANTINE, parsed_files.filter("status != 'ok'")
        )
    )
    return bronze_rows(parsed_files)


def upsert_profiles(database: Database, new_overview: DataFrame) -> None:
    """Upsert new profile pulls into ``stg_overview``."""
    pulls = materialize(
        companies.parse_overview_pulls(new_overview, lenient=is_lenient(database))
    )
    database.publish_all(
        lambda: write_upsert(
            database,
            STG_OVERVIEW,
            accepted(pulls),
            "ingested_at_ts",
            companies.PROFILE_TIE_BREAKERS,
        ),
        lambda: write_rejects(database, pulls, tables.STG_OVERVIEW_QUARANTINE),
    )


def upsert_prices(database: Database, new_prices: DataFrame) -> None:
    """Upsert new price bars into ``stg_daily_prices`` without updating the fact; see :func:`refresh_fact`."""
    _publish_without_fact(database, _write_prices(database, new_prices)[0])


def merge_company_history(database: Database, new_overview: DataFrame) -> None:
    """Merge new profile pulls into the dimension without updating the fact; see :func:`refresh_fact`."""
    _publish_without_fact(database, _write_history(database, new_overview)[0])


def refresh_fact(database: Database, new_pulls: Bronze) -> DataFrame:
    """Refresh the fact table and its two upstream models, and return the changed fact rows.

    Only symbols in the new pulls are recomputed, each from its earliest affected date. Changed rows are appended to
    ``fct_daily_prices_changes`` with the ID of this refresh. All tables are published atomically, so an interrupted
    refresh changes nothing.
    """
    if not is_fact_current(database):
        raise NeedsFullBuildError("the stored fact is behind the models under it")
    (price_writes, price_starts), (history_writes, profile_starts) = run_concurrently(
        database.spark,
        lambda: _write_prices(database, new_pulls.time_series_daily),
        lambda: _write_history(database, new_pulls.overview),
    )
    pending_writes = [*price_writes, *history_writes]
    symbols = price_starts.select("symbol").union(profile_starts.select("ticker"))
    dimension = read_buckets(database, DIM_COMPANY, symbols, pending_writes)
    start_dates = price_starts.unionByName(
        _get_affected_start_dates(profile_starts, dimension)
    )
    affected = materialize(
        start_dates.groupBy("symbol").agg(F.min("since").alias("since"))
    )
    prices = _read_rows_since(database, STG_DAILY_PRICES, affected, pending_writes)
    existing = _read_rows_since(database, FCT_DAILY_PRICES, affected)
    recomputed = join_prices_to_dimension(
        prices, dimension.join(affected, col("ticker") == col("symbol"), "semi")
    )

    refresh_id = database.mark(_REFRESH_MARKER) + 1
    diff = compute_changes(
        existing, recomputed, FCT_DAILY_PRICES.key, series=["symbol"]
    )
    feed_write = database.write(
        FACT_CHANGE_FEED, diff.withColumn("refresh", lit(refresh_id))
    )
    changes = database.read(FACT_CHANGE_FEED, feed_write.folders).drop("refresh")
    database.publish(
        *pending_writes,
        feed_write,
        write_changes(database, FCT_DAILY_PRICES, changes),
        marks={_REFRESH_MARKER: refresh_id},
    )
    return changes


def write_rejects(
    database: Database, validated: DataFrame, quarantine: Table
) -> PendingWrite:
    """Append rejected rows that are not already in the quarantine table."""
    return append_missing_rows(
        database, quarantine, get_rejected_rows(validated, quarantine)
    )


def _write_prices(
    database: Database, new_prices: DataFrame
) -> tuple[list[PendingWrite], DataFrame]:
    """Write staged and rejected prices; return the pending writes and the earliest new date per ``symbol``."""
    bars = materialize(parse_bars(new_prices, is_lenient(database)), compact=True)
    writes = run_concurrently(
        database.spark,
        lambda: write_upsert(
            database,
            STG_DAILY_PRICES,
            accepted(bars),
            "ingested_at_ts",
            BAR_VALUE_COLUMNS,
        ),
        lambda: write_rejects(database, bars, tables.STG_DAILY_PRICES_QUARANTINE),
    )
    return writes, accepted(bars).groupBy("symbol").agg(
        F.min("price_date").alias("since")
    )


def _write_history(
    database: Database, new_overview: DataFrame
) -> tuple[list[PendingWrite], DataFrame]:
    """Write the dimension, snapshots and rejects; return the pending writes and earliest new pull time per ``ticker``.

    History before that pull cannot change, except for the end time of the version active at that point. Each ticker
    is therefore recomputed only from that version onward, and in-order pulls need no older snapshots.
    """
    if database.has(DIM_COMPANY) and not database.has(COMPANY_PULLS):
        raise NeedsFullBuildError(
            "the dimension was stored without the pulls behind it"
        )
    pulls = materialize(
        companies.require_pull_time(
            companies.parse_overview_pulls(new_overview, lenient=is_lenient(database))
        )
    )
    new_snapshots = companies.get_company_snapshots(pulls)
    start_times = new_snapshots.groupBy("ticker").agg(F.min("pulled_at").alias("since"))

    existing_snapshots = _read_rows_since(database, COMPANY_PULLS, start_times)
    versions = read_buckets(database, DIM_COMPANY, new_snapshots.select("ticker"))
    affected_versions = join_null_safe(versions, start_times, ["ticker"]).filter(
        "is_current or dbt_valid_to >= since"
    )
    base_versions = affected_versions.filter(
        "dbt_valid_from < since"
    ).withColumnRenamed("dbt_valid_from", "pulled_at")
    recomputed = companies.build_company_scd2(
        union_all(
            [
                base_versions.select(*new_snapshots.columns),
                existing_snapshots,
                new_snapshots,
            ]
        )
    )
    writes = run_concurrently(
        database.spark,
        lambda: write_recomputed_rows(
            database, DIM_COMPANY, affected_versions, recomputed
        ),
        lambda: database.write(
            COMPANY_PULLS, new_snapshots.subtract(existing_snapshots)
        ),
        lambda: write_rejects(database, pulls, tables.DIM_COMPANY_QUARANTINE),
    )
    return writes, start_times


def _publish_without_fact(database: Database, writes: list[PendingWrite]) -> None:
    """Publish an upstream model, which must be first in ``writes``, and mark the fact stale if that model changed."""
    has_changed = writes[0].folders or writes[0].supersedes
    database.publish(*writes, marks={FACT_STALE: 1} if has_changed else {})


def _read_rows_since(
    database: Database,
    table: Table,
    start_times: DataFrame,
    pending_writes: Sequence[PendingWrite] = (),
) -> DataFrame:
    """Read the rows for each key in the first column of ``start_times``, at or after that key's ``since`` value."""
    period, bucket = table.partitions
    candidates, _ = split_by_keys(
        read_since(database, table, start_times, pending_writes),
        start_times,
        [bucket.source],
    )
    joined = join_null_safe(candidates, start_times, [bucket.source])
    return joined.filter(f"{period.source} >= since").drop("since")


def _get_affected_start_dates(
    profile_starts: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return the earliest date per symbol whose company columns can change: the start of the preceding version.

    The first version also covers all earlier dates, so every date is affected unless at least two precede the new pulls.
    """
    prior_start_sql = "if(dbt_valid_from < since, date(dbt_valid_from), null)"
    return (
        join_null_safe(dimension, profile_starts, ["ticker"])
        .groupBy(col("ticker").alias("symbol"))
        .agg(
            expr(
                f"if(count({prior_start_sql}) > 1, max({prior_start_sql}), date '{EPOCH}') as since"
            )
        )
    )
