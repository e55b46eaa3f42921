"""Build SCD Type 2 history from repeated snapshots, without row-level updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, isnull, lag, lead, struct

from quotelake.operators.latest import latest_per_key
from quotelake.operators.ordered import hour_slice, with_previous, with_running_total


def deduplicate_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Keep the snapshot with the greatest ``tie_breakers`` per key and timestamp, dropping null keys and timestamps."""
    valid_snapshots = snapshots.filter(
        " and ".join(f"`{column}` is not null" for column in (*keys, time_col))
    )
    return latest_per_key(
        valid_snapshots, [*keys, time_col], tie_breakers[0], tie_breakers[1:]
    )


def build_scd2_history(
    snapshots: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Return one row per version, with the keys, ``tracked_cols``, ``valid_from``, ``valid_to`` and ``is_current``.

    A version starts at a key's first snapshot and whenever the tracked values differ from the previous snapshot,
    using null-safe comparison. It ends when the next version starts. Ties on the timestamp are resolved by the
    greatest ``tie_breakers``, then by the greatest tracked values.

    Versions are computed within hourly slices, and only the first and last of each slice are merged per key, so no
    single task processes all snapshots of a hot key.
    """
    state = struct(*tracked_cols)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("valid_from")
    runs = (
        deduplicate_snapshots(snapshots, keys, time_col, [*tie_breakers, *tracked_cols])
        .select(
            *keys,
            state.alias("_state"),
            col(time_col).alias("valid_from"),
            hour_slice(time_col).alias("_slice"),
        )
        .withColumn("_before", lag("_state").over(slice_window))
        .filter("_state is distinct from _before")
        .withColumn("_next", lead("valid_from").over(slice_window))
    )
    # The first run in a slice may just continue the last run of the previous slice. In that case it is not a new
    # version, and its end time, if any, becomes the end time of the version it continues.
    next_change = lead(expr("if(_is_version, valid_from, _next)")).over(slice_window)
    versions = (
        runs.withColumns(
            {
                "_slice": expr("if(_before is null or _next is null, null, _slice)"),
                "_is_version": expr("_before is not null"),
            }
        )
        .withColumn("_before", lag("_state").over(slice_window))
        .withColumn(
            "_is_version", expr("_is_version or _state is distinct from _before")
        )
        .filter("_is_version or _next is not null")
        .withColumn("valid_to", coalesce("_next", next_change))
        .filter("_is_version")
    )
    return versions.select(
        *keys,
        "_state.*",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def number_versions(
    snapshots: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Add ``is_new_version`` (0 or 1) and its running sum, ``version_id``.

    Snapshots must be unique per key and timestamp. A key's first snapshot is compared against all-null values.
    """
    change_condition = " or ".join(
        f"`{column}` is distinct from previous.`{column}`" for column in tracked_cols
    )
    flagged = with_previous(snapshots, keys, time_col, tracked_cols).withColumn(
        "is_new_version", expr(f"int({change_condition})")
    )
    numbered = with_running_total(
        flagged.drop("previous"), keys, [time_col], col("is_new_version")
    )
    return numbered.withColumnRenamed("running_total", "version_id").drop("group_total")
