"""Pack documents into training sequences using best-fit decreasing bin packing with conflict constraints.

Each sequence is a fixed-capacity bin that tracks its sources and duplicate clusters in two bitmasks. Pieces are
processed in descending order of length. Open bins are sorted by remaining capacity; the search starts at the first
bin with enough space and scans forward to the first one without a conflict, which is the tightest compatible fit.

Pieces are shuffled into fixed-size pools that are packed independently. This spreads a skewed source or cluster
across all pools and keeps the work per task bounded.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Hashable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from quotelake.operators.ordered import with_running_total
from quotelake.operators.relational import join_null_safe
from quotelake.sources.scratch import materialize


def pack_documents(
    docs: DataFrame,
    capacity: int,
    *,
    length: Column | str,
    source: Column | str,
    cluster: Column | str,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Pack ``docs`` into bins of ``capacity`` tokens, with each source and cluster appearing at most once per bin.

    ``length`` is the document's token count. Only documents longer than ``capacity`` are split, into full-size pieces
    plus a remainder. Returns one row per piece: ``doc_id``, ``source``, ``cluster``, ``piece`` (zero-based),
    ``first_token`` and ``n_tokens`` within the document, ``bin_id`` and ``bin_offset``. Bin ids may have gaps.

    A null source or cluster never conflicts. A document with a null or non-positive length yields one empty piece
    with no bin. Duplicate rows and null ids are packed like any other row. Ties between bins go to the one opened
    first, and the result is independent of input row order. Other columns are ignored; empty input returns no rows.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("a bin must hold a token, and a pool a piece")
    doc_lengths = docs.select(
        "doc_id", source, cluster, greatest(length, lit(0)).cast("bigint")
    )
    exploded = doc_lengths.toDF("doc_id", "source", "cluster", "length").withColumn(
        "piece", explode(expr(f"sequence(0, greatest(length - 1, 0) div {capacity})"))
    )
    with_offsets = exploded.withColumn("first_token", col("piece") * capacity)
    pieces = with_offsets.withColumn(
        "n_tokens", expr(f"least(length - first_token, {capacity})")
    ).drop("length")
    piece_cols = pieces.columns
    # The unique id breaks ties so that even heavily duplicated rows are spread across tasks.
    sort_keys = {
        "draw": xxhash64(struct(*piece_cols).cast("string")),
        "repeat": monotonically_increasing_id(),
    }
    numbered = with_running_total(
        materialize(pieces.withColumns(sort_keys)), [], list(sort_keys), lit(1)
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("n_tokens", "descending"), ("running_total", "ascending")]
        )
        placements = list(
            best_fit(
                *(pool[name].to_pylist() for name in ("n_tokens", "source", "cluster")),
                capacity,
            )
        )
        first_bin_id = pool["pool"][0].as_py() * pool_pieces
        bin_ids = pa.array(
            [None if idx is None else first_bin_id + idx for idx, _ in placements],
            pa.int64(),
        )
        offsets = pa.array([offset for _, offset in placements], pa.int64())
        return (
            pool.select(piece_cols)
            .append_column("bin_id", bin_ids)
            .append_column("bin_offset", offsets)
        )

    pools = numbered.withColumn(
        "pool", expr(f"(running_total - 1) div {pool_pieces}")
    ).drop(*sort_keys)
    schema = pools.selectExpr(
        *piece_cols, "bigint(null) as bin_id", "bigint(null) as bin_offset"
    ).schema
    return pools.groupBy("pool").applyInArrow(pack_pool, schema)


def fill_sequences(
    pieces: DataFrame, docs: DataFrame, *, tokens: Column | str, cluster: Column | str
) -> DataFrame:
    """Build the sequences planned by :func:`pack_documents`: ``bin_id``, ``tokens`` and piece offsets (``starts``).

    ``docs`` is deduplicated on ``doc_id`` and ``cluster``; rows sharing that key are assumed to have the same tokens.
    """
    join_keys = ["doc_id", "cluster"]
    doc_tokens = (
        docs.select("doc_id", cluster, tokens)
        .toDF(*join_keys, "tokens")
        .dropDuplicates(join_keys)
    )
    piece_tokens = join_null_safe(
        pieces.filter("bin_id is not null"), doc_tokens, join_keys
    ).selectExpr(
        "bin_id",
        "struct(bin_offset, slice(tokens, int(first_token) + 1, int(n_tokens)) as tokens) as part",
    )
    bins = piece_tokens.groupBy("bin_id").agg(
        sort_array(collect_list("part")).alias("parts")
    )
    return bins.selectExpr(
        "bin_id", "flatten(parts.tokens) as tokens", "parts.bin_offset as starts"
    )


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> Iterator[tuple[int | None, int | None]]:
    """Pack pieces in input order, yielding the bin index and offset of each, or ``(None, None)`` if it is empty."""
    open_bins: list[tuple[int, int, int, int]] = []
    num_bins = 0
    for length, source_bit, cluster_bit in zip(
        lengths, _bits(sources), _bits(clusters)
    ):
        if not length:
            yield None, None
            continue
        for position in range(bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_idx, source_mask, cluster_mask = open_bins[position]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[position]
                break
        else:
            remaining = capacity
            bin_idx = num_bins
            source_mask = 0
            cluster_mask = 0
            num_bins += 1
        if remaining > length:
            insort(
                open_bins,
                (
                    remaining - length,
                    bin_idx,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        yield bin_idx, capacity - remaining


def _bits(values: Sequence[Hashable]) -> list[int]:
    """Encode each distinct value as a unique single-bit mask, and null as 0."""
    bit_positions: dict[Hashable, int] = {}
    return [
        0 if value is None else 1 << bit_positions.setdefault(value, len(bit_positions))
        for value in values
    ]
