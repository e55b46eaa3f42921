"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

Split two vectors into segments of l components. Their squared distance is at least the sum over the segments of
l * ((difference of means)^2 + (difference of standard deviations)^2) (Hwang, Han and Ahn, 2012). These statistics
preserve a vector's norm, so the lower bound on the distance gives an upper bound on the inner product: the inner
product of the statistics themselves. Long segments give a cheap bound and short ones a tight one. Only the candidates
that survive pruning at every resolution are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from quotelake.llm.arrays import from_list_array
from quotelake.sources.scratch import materialize

_QUERY_BATCH_SIZE = 64
_SEEDS_PER_RESULT = 3
_ROUNDING_MARGIN = 1e-9
_LONG_LIMIT = 2**63


def quantise(embedding: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x). Null if the vector is null or has a null or non-finite component."""
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    segment_lengths: Sequence[int] = (16, 4, 2),
    query_block: int = 2048,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id, and a
    candidate with the query's own id is skipped. Rows with a null id or vector are dropped, and an empty input gives
    an empty result. Duplicate queries are deduplicated, while duplicate candidates are ranked separately. Shorter
    vectors are zero-padded, and scores are clamped to the signed 64-bit range.

    Each pair of a query block (about ``query_block`` rows) and a candidate block (about ``candidate_block`` rows) is
    searched in one task, which emits only its local top ``k`` for each query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = materialize(
        _deduplicate_vectors(queries).withColumn("variant", xxhash64("vector"))
    )
    candidate_df = materialize(_deduplicate_vectors(candidates))
    rows = max(ceil(query_df.count() / query_block), 1)
    columns = max(ceil(candidate_df.count() / candidate_block), 1)

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_cell(query_rows, candidate_rows, k, segment_lengths)

    local_top_k = (
        _group_by_grid_cell(query_df, ("row", rows), ("column", columns))
        .cogroup(_group_by_grid_cell(candidate_df, ("column", columns), ("row", rows)))
        .applyInArrow(
            search, "query_id bigint, variant bigint, vec_id bigint, score bigint"
        )
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        desc("score"), "vec_id"
    )
    ranked = local_top_k.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def compute_segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return per-segment means and standard deviations, scaled so their inner products bound those of the vectors."""
    segments = vectors.reshape(len(vectors), -1, length)
    return np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def prune_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    allowed: np.ndarray,
    k: int,
    segment_lengths: Sequence[int],
) -> Iterator[np.ndarray]:
    """Yield, for each query, the indices of the ``allowed`` candidates that could still be in its top ``k``.

    At each resolution, the candidates with the highest upper bounds are scored to set the pruning threshold.
    """
    levels = [
        (length, compute_segment_statistics(candidates, length))
        for length in segment_lengths
    ]
    max_norm = np.linalg.norm(candidates, axis=1).max()
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch, active = (
            queries[start : start + _QUERY_BATCH_SIZE],
            allowed[start : start + _QUERY_BATCH_SIZE],
        )
        margin = _ROUNDING_MARGIN * max_norm * np.linalg.norm(batch, axis=1)
        threshold, remaining = np.full(len(batch), -np.inf), np.arange(len(candidates))
        for length, statistics in levels:
            if len(remaining) <= k:
                break
            bounds = (
                compute_segment_statistics(batch, length)
                @ statistics.take(remaining, axis=0).T
            )
            bounds[~active] = -np.inf
            n_seeds = min(_SEEDS_PER_RESULT * k, len(remaining))
            seeds = np.argpartition(bounds, -n_seeds)[:, -n_seeds:]
            scores = np.einsum("qd,qsd->qs", batch, candidates[remaining[seeds]])
            scores[~np.take_along_axis(active, seeds, axis=1)] = -np.inf
            threshold = np.maximum(threshold, np.partition(scores, -k)[:, -k] - margin)
            active = active & (bounds >= threshold[:, None])
            keep_mask = active.any(axis=0)
            active, remaining = active.compress(keep_mask, axis=1), remaining[keep_mask]
        yield from (remaining.compress(row) for row in active)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid = typed.filter("vec_id is not null and forall(vector, x -> x is not null)")
    return valid.groupBy("vec_id", "vector").agg(count("*").alias("copies"))


def _group_by_grid_cell(
    vectors: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> GroupedData:
    """Group vectors by grid cell, hash-partitioning along ``hash_axis`` and replicating along ``replica_axis``."""
    coordinates = {
        hash_axis[0]: pmod(xxhash64("vec_id", "vector"), lit(hash_axis[1])).cast("int"),
        replica_axis[0]: explode(sequence(lit(0), lit(replica_axis[1] - 1))),
    }
    return vectors.withColumns(coordinates).groupBy("row", "column")


def _search_cell(
    queries: pa.Table, candidates: pa.Table, k: int, segment_lengths: Sequence[int]
) -> pa.Table:
    candidates = candidates.take(
        np.repeat(
            np.arange(len(candidates)), np.minimum(candidates["copies"].to_numpy(), k)
        )
    )
    candidates = candidates.sort_by("vec_id")
    query_idx, match_idx, scores = [], [], []
    if len(queries) and len(candidates):
        exact = _to_padded_matrices(
            [queries["vector"], candidates["vector"]], lcm(*segment_lengths)
        )
        approximate = [matrix.astype(float, copy=False) for matrix in exact]
        allowed = (
            queries["vec_id"].to_numpy()[:, None] != candidates["vec_id"].to_numpy()
        )
        for query, remaining in enumerate(
            prune_candidates(*approximate, allowed, k, segment_lengths)
        ):
            products = exact[1].take(remaining, axis=0) @ exact[0][query]
            top_k = _top_k_indices(products, k)
            query_idx += [query] * len(top_k)
            match_idx += remaining[top_k].tolist()
            scores += [
                min(max(int(product), -_LONG_LIMIT), _LONG_LIMIT - 1)
                for product in products[top_k].tolist()
            ]
    query_idx, match_idx, scores = (
        pa.array(values, pa.int64()) for values in (query_idx, match_idx, scores)
    )
    columns = [
        queries["vec_id"].take(query_idx),
        queries["variant"].take(query_idx),
        candidates["vec_id"].take(match_idx),
        scores,
    ]
    return pa.table(columns, ["query_id", "variant", "vec_id", "score"])


def _to_padded_matrices(
    columns: list[pa.ChunkedArray], multiple: int
) -> list[np.ndarray]:
    """Build zero-padded matrices of equal width, using doubles if inner products stay exact, else Python ints."""
    ragged = [from_list_array(column) for column in columns]
    width = multiple * max(
        ceil(max(np.diff(offsets).max() for _, offsets in ragged) / multiple), 1
    )
    max_abs = max(np.abs(values.astype(float)).max(initial=0) for values, _ in ragged)
    matrices = []
    for values, offsets in ragged:
        matrix = np.zeros(
            (len(offsets) - 1, width), float if width * max_abs**2 < 2**53 else object
        )
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        matrices.append(matrix)
    return matrices


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    indices = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]
