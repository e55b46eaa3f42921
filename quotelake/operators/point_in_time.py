"""Point-in-time (as-of) join of each fact to the SCD Type 2 version that was valid on its date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from quotelake.operators.hot_keys import ROWS_PER_TASK, find_hot_keys
from quotelake.operators.latest import first_per_key
from quotelake.operators.relational import shuffle_with_narrow_decimals

EPOCH = date(1970, 1, 1)


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    *,
    extend_to: date | None = EPOCH,
    one_fact_per_day: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
    bucket: Column | None = None,
) -> DataFrame:
    """Return each fact exactly once with the non-key columns of ``history``, which are null if no version matches.

    A version covers the dates from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), so a day's last version
    applies to the whole day. Versions must not overlap. With ``extend_to``, each key's first version is backdated to
    that date, and earlier facts are unmatched. Null keys and dates never match.

    A range join would compare each fact with every version of its key. Instead, facts and versions are sorted into
    one timeline per key, and versions are forward-filled onto the facts. A timeline holds at most one version per day.
    For hot keys, facts are salted and versions are replicated per salt. Pass ``one_fact_per_day`` if facts are unique
    per key and date: the number of days then bounds every timeline, so hot key detection is skipped.

    With ``bucket``, an expression over the keys, timelines are split by quarter and the result is clustered by quarter
    and bucket, so it can be written that way without another shuffle. ``facts`` should then be materialized.
    """
    version_cols = [column for column in history.columns if column not in keys]
    effective_versions = _with_effective_date(
        history, keys, valid_from, valid_to, extend_to
    )
    versions = effective_versions.select(
        *keys, col("_start").alias(date_col), struct(*version_cols).alias("_version")
    )
    fact_rows, timeline_keys = facts, keys
    if not one_fact_per_day:
        hot_keys = find_hot_keys(
            facts.select(xxhash64(*keys).alias("_hash")), ["_hash"], rows_per_task
        )
        is_hot_key = xxhash64(*keys) == col("_hash")
        num_salts = expr("coalesce(_pieces, 1)")
        salt = pmod(xxhash64(date_col, spark_partition_id()), num_salts)
        fact_rows = facts.join(hot_keys, is_hot_key, "left").withColumn("_salt", salt)
        versions = versions.join(hot_keys, is_hot_key, "left").withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        timeline_keys = [*keys, "_salt"]
    if bucket is not None:
        fact_rows = fact_rows.withColumn("_quarter", trunc(date_col, "quarter"))
        versions = _explode_by_quarter(versions, facts, keys, date_col, valid_to)
        timeline_keys = ["_quarter", "_bucket", *timeline_keys]

    timeline = fact_rows.unionByName(versions, allowMissingColumns=True).withColumn(
        "_is_fact", isnull("_version")
    )
    if bucket is not None:
        timeline = timeline.withColumn("_bucket", bucket)
        timeline = shuffle_with_narrow_decimals(
            timeline, lambda df: df.repartitionByRange(*timeline_keys)
        )
    fill_window = (
        Window.partitionBy(*timeline_keys)
        .orderBy(date_col, "_is_fact")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_version", last("_version", ignorenulls=True).over(fill_window)
        )
        .filter("_is_fact")
        .withColumn(
            "_version",
            expr(
                f"if(`{date_col}` >= cast(_version.`{valid_to}` as date), null, _version)"
            ),
        )
        .select(*facts.columns, "_version.*")
    )


def _explode_by_quarter(
    versions: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_to: str,
) -> DataFrame:
    """Replicate each version for every ``_quarter`` in which it is valid and its key has facts."""
    fact_quarters = facts.select(
        *keys, trunc(date_col, "quarter").alias("_quarter")
    ).distinct()
    quarters_by_key = fact_quarters.groupBy(*keys).agg(
        collect_list("_quarter").alias("_quarters")
    )
    overlaps_quarter = f"q >= trunc(`{date_col}`, 'quarter') and (q < cast(_version.`{valid_to}` as date)) is not false"
    quarter = expr(f"explode(filter(_quarters, q -> {overlaps_quarter}))")
    return (
        versions.join(quarters_by_key, list(keys))
        .withColumn("_quarter", quarter)
        .drop("_quarters")
    )


def _with_effective_date(
    history: DataFrame,
    keys: Sequence[str],
    valid_from: str,
    valid_to: str,
    extend_to: date | None,
) -> DataFrame:
    """Return the versions that cover at least one date, with their effective date in ``_start``."""
    start_date_sql = f"cast(`{valid_from}` as date)"
    versions = history.filter(
        " and ".join(f"`{column}` is not null" for column in (*keys, valid_from))
    )
    has_nonempty_range = f"(_start < cast(`{valid_to}` as date)) is not false"
    if not extend_to:
        return versions.withColumn("_start", expr(start_date_sql)).filter(
            has_nonempty_range
        )
    # Emit a second row with a null start for each version. Only the earliest per key is kept and backdated.
    candidates = versions.withColumn(
        "_start", expr(f"explode(array({start_date_sql}, null))")
    ).filter(has_nonempty_range)
    deduplicated = first_per_key(candidates, [*keys, "_start"], [valid_from])
    return deduplicated.withColumn(
        "_start", expr(f"greatest(_start, date '{extend_to}')")
    ).filter(has_nonempty_range)
