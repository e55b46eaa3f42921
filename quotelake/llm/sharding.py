"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of rows that must be co-located are processed in descending order of size, and each is assigned to the currently
least-loaded shard using a min-heap.

A single heap does not scale to billions of groups, so groups are bucketed into size classes, processed largest first.
Each class is hash-partitioned into slices of bounded size, and each slice is scheduled against its proportional share
of the current shard loads. Only the loads are collected to the driver between classes. If every class fits in one
slice, the result is identical to sequential LPT.
"""

from __future__ import annotations

from heapq import heapify, heapreplace
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from quotelake.operators.ordered import with_running_total
from quotelake.operators.relational import join_null_safe, union_all
from quotelake.sources.scratch import materialize

# Sizes within a class differ by less than this factor, so no group is large relative to a shard's share of a slice.
_SIZE_CLASS_RATIO = 256.0


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    group: Column | str,
    size: Column | str,
    slice_groups_per_shard: int = 1024,
) -> DataFrame:
    """Add a zero-based ``shard`` id and a contiguous, zero-based ``slot`` within that shard to each row.

    Rows with the same ``group`` key get the same shard and consecutive slots; null is treated as a regular key. A group
    larger than the average shard gets its own shard. A null or negative ``size`` counts as 0. Ties in group size are
    broken by the key cast to string, so the result is independent of input row order. Duplicate rows each get a slot,
    existing ``shard`` or ``slot`` columns are replaced, and empty input returns no rows.

    This sorts the rows, so for a large corpus pass only ids and sizes, and join the texts back afterwards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = rows.select(struct("*"), group, greatest(size, lit(0)).cast("bigint")).toDF(
        "row", "key", "size"
    )
    # The unique id breaks ties so that even heavily duplicated rows are spread across tasks.
    tiebreakers = {
        "row_hash": xxhash64(col("row").cast("string")),
        "repeat": monotonically_increasing_id(),
    }
    staged = materialize(keyed.withColumns(tiebreakers))
    groups = materialize(staged.groupBy("key").agg(F.sum("size").alias("size")))
    assignments = _schedule_groups(
        groups, num_shards, num_shards * slice_groups_per_shard
    )
    sharded = join_null_safe(staged, assignments.select("key", "shard"), ["key"])
    numbered = with_running_total(sharded, ["shard"], ["key", *tiebreakers], lit(1))
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered.select(
        *passthrough_cols, "shard", expr("running_total - 1 as slot")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _schedule_groups(
    groups: DataFrame, num_shards: int, groups_per_slice: int
) -> DataFrame:
    """Assign a ``shard`` to each group, one size class at a time."""
    size_class = floor(log(_SIZE_CLASS_RATIO, greatest("size", lit(1))))
    class_stats = groups.groupBy(size_class).agg(F.count("*"), F.sum("size")).collect()
    loads = [0] * num_shards
    assignments = [groups.limit(0).withColumn("shard", lit(0))]
    for class_id, count, total_size in sorted(class_stats, reverse=True):
        members = groups.filter(size_class == class_id)
        assignments.append(
            materialize(
                _schedule_size_class(
                    members, ceil(count / groups_per_slice), total_size, tuple(loads)
                )
            )
        )
        for shard, added_size in assignments[-1].groupBy("shard").sum("size").collect():
            loads[shard] += added_size
    return union_all(assignments)


def _schedule_size_class(
    groups: DataFrame, num_slices: int, total_size: int, loads: tuple[int, ...]
) -> DataFrame:
    def schedule_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("name", "ascending")])
        sizes = table["size"].to_pylist()
        slice_id = table["slice"][0].as_py()
        load_fraction = sum(sizes) / total_size if total_size else 1
        # Rotate the tie-breaking order per slice so that small imbalances do not accumulate on one shard.
        heap = [
            (load * load_fraction, (shard - slice_id) % len(loads), shard)
            for shard, load in enumerate(loads)
        ]
        heapify(heap)
        shard_ids = []
        for size in sizes:
            load, rank, shard = heap[0]
            heapreplace(heap, (load + size, rank, shard))
            shard_ids.append(shard)
        return table.select(["key", "size"]).append_column(
            "shard", pa.array(shard_ids, pa.int32())
        )

    sliced = groups.withColumns(
        {
            "name": col("key").cast("string"),
            "slice": pmod(xxhash64("key"), lit(num_slices)),
        }
    )
    schema = groups.withColumn("shard", lit(None).cast("int")).schema
    return sliced.groupBy("slice").applyInArrow(schedule_slice, schema)
