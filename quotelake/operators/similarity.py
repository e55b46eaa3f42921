"""Nearest neighbours among unit vectors, whose dot product is their similarity.

Vectors are never joined pair by pair. A group is cut into blocks of bounded size, and a task multiplies two blocks as
matrices and emits only the answer for that tile. An exact search needs every tile of a group, so its work is
quadratic in the largest group, but it spreads evenly over the cluster. :func:`similar_pairs` avoids that by hashing.

Inputs have the columns ``id`` (unique text) and ``vector``. They are read twice and should be materialized.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, desc, expr, lit, size

from quotelake.operators.latest import top_n_per_key
from quotelake.operators.relational import with_group_totals
from quotelake.sources.scratch import materialize

# Tasks carry this module's code with them, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SIZE = 2048
# Similarities are ranked and compared at this many decimals, which hides the noise of summation order.
DECIMALS = 9

_MIN_SIGNATURE_BITS = 512
# A pair right at the threshold differs in more bits than its mean plus so many deviations once in 30,000 times.
_SCREEN_DEVIATIONS = 4


@dataclass(frozen=True)
class _Tile:
    """Two blocks, each sorted by id, and the similarity of every left row to every right row but itself."""

    left: pa.Table
    right: pa.Table
    similarity: np.ndarray
    is_diagonal: bool


def find_nearest_neighbours(
    vectors: DataFrame, groups: Sequence[str], count: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Each vector's ``count`` most similar ones in its group, exactly; ties go to the smaller id.

    Returns ``id``, ``neighbour``, ``similarity`` and ``position``.
    """

    def best_of(
        rows: pa.Table, others: pa.Table, similarity: np.ndarray
    ) -> Iterator[pa.Table]:
        scores = similarity.round(DECIMALS)
        every_row = np.arange(rows.num_rows)
        for _ in range(min(count, others.num_rows)):
            best = scores.argmax(axis=1)
            found = {
                "similarity": similarity[every_row, best],
                "score": scores[every_row, best],
            }
            yield pa.table(
                {"id": rows["id"], "neighbour": others["id"].take(best), **found}
            )
            scores[every_row, best] = -np.inf

    def search(tile: _Tile) -> Iterator[pa.Table]:
        yield from best_of(tile.left, tile.right, tile.similarity)
        if not tile.is_diagonal:
            yield from best_of(tile.right, tile.left, tile.similarity.T)

    schema = "id string, neighbour string, similarity double, score double"
    candidates = _map_tiles(vectors, groups, block_size, search, schema).filter(
        "score >= -1"
    )
    return top_n_per_key(candidates, ["id"], [desc("score"), "neighbour"], count).drop(
        "score"
    )


def summarize_similarity_graph(
    vectors: DataFrame,
    groups: Sequence[str],
    threshold: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """A summary of the graph that links the vectors of a group whose similarity is at least ``threshold``.

    Returns ``id``, ``anchor`` and ``links``, at most once per vector and tile however dense the graph is. The sum of a
    vector's ``links`` is its degree, and the edges from ``id`` to ``anchor`` connect the same vectors as the graph.
    """

    def summarize(tile: _Tile) -> Iterator[pa.Table]:
        linked = tile.similarity.round(DECIMALS) >= threshold
        ids = tile.left["id"]
        if not tile.is_diagonal:
            left, right = linked.shape
            linked = np.block(
                [
                    [np.zeros((left, left), bool), linked],
                    [linked.T, np.zeros((right, right), bool)],
                ]
            )
            ids = pa.concat_tables([tile.left, tile.right])["id"]
        degrees = linked.sum(axis=1)
        anchors = np.full(len(ids), -1)
        members = np.flatnonzero(degrees)
        for member in members:
            frontier = [member] if anchors[member] < 0 else []
            while len(frontier):
                anchors[frontier] = member
                frontier = np.flatnonzero(linked[frontier].any(axis=0) & (anchors < 0))
        yield pa.table(
            {
                "id": ids.take(members),
                "anchor": ids.take(anchors[members]),
                "links": degrees[members],
            }
        )

    return _map_tiles(
        vectors, groups, block_size, summarize, "id string, anchor string, links bigint"
    )


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float,
    miss_rate: float = 0.005,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """The pairs ``id_a < id_b`` whose ``similarity`` is at least ``threshold``, found by random-hyperplane hashing.

    Only vectors that share a bucket in some band are compared (Charikar, "Similarity Estimation Techniques from
    Rounding Algorithms", 2002). Bands get more bits as the vectors get more numerous, which keeps buckets small, and
    there are enough bands for a pair right at the threshold to be missed with a chance below ``miss_rate``.

    What goes to the bands is a vector's signature of one bit per hyperplane. Pairs in a bucket are screened on all of
    these bits, and only those that pass are joined with their vectors.
    """
    total, dimensions = vectors.agg(
        F.count("*"), coalesce(F.max(size("vector")), lit(0))
    ).first()
    bits = max(4, math.ceil(math.log2(1 + 8 * total / block_size)))
    collision = (1 - math.acos(threshold) / math.pi) ** bits
    bands = (
        math.ceil(math.log(miss_rate) / math.log1p(-collision)) if collision < 1 else 1
    )
    length = max(_MIN_SIGNATURE_BITS, 64 * math.ceil(bands * bits / 64))
    planes = np.random.default_rng(seed).standard_normal((dimensions, length))
    flip = math.acos(threshold) / math.pi
    least_agreement = 1 - 2 * (
        flip + _SCREEN_DEVIATIONS * math.sqrt(flip * (1 - flip) / length)
    )

    @arrow_udf("struct<signature: array<bigint>, buckets: array<bigint>>")
    def hashes(column: pa.Array) -> pa.Array:
        signs = as_matrix(column) @ planes > 0
        buckets = signs[:, : bands * bits].reshape(-1, bands, bits) @ (
            1 << np.arange(bits)
        )
        fields = [
            as_lists(np.packbits(signs, axis=1).view(np.int64)),
            as_lists(buckets),
        ]
        return pa.StructArray.from_arrays(fields, ["signature", "buckets"])

    def signs_of(rows: pa.Table) -> np.ndarray:
        return np.unpackbits(as_matrix(rows["signature"]).view(np.uint8), axis=1)

    def screen(tile: _Tile) -> Iterator[pa.Table]:
        agrees = tile.similarity.round(DECIMALS) >= least_agreement
        rows, columns = np.nonzero(np.triu(agrees) if tile.is_diagonal else agrees)
        # A pair belongs to the first band in which it collides, so that no other band repeats it.
        left = signs_of(tile.left)
        right = signs_of(tile.right)
        for start in range(0, tile.left["band"][0].as_py() * bits, bits):
            is_first = (
                left[rows, start : start + bits] != right[columns, start : start + bits]
            ).any(axis=1)
            rows, columns = rows[is_first], columns[is_first]
        yield pa.table(
            {"a": tile.left["id"].take(rows), "b": tile.right["id"].take(columns)}
        )

    def unit_signatures(rows: pa.Table) -> np.ndarray:
        return (2.0 * signs_of(rows) - 1) / math.sqrt(length)

    hashed = materialize(
        vectors.select("id", hashes("vector").alias("hashes")).select("id", "hashes.*")
    )
    banded = hashed.selectExpr(
        "id", "signature", "posexplode(buckets) as (band, bucket)"
    )
    candidates = _map_tiles(
        banded,
        ["band", "bucket"],
        block_size,
        screen,
        "a string, b string",
        unit_signatures,
    )
    product = "aggregate(zip_with(vector_a, vector_b, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    return (
        candidates.join(vectors.selectExpr("id as a", "vector as vector_a"), "a")
        .join(vectors.selectExpr("id as b", "vector as vector_b"), "b")
        .selectExpr(
            "least(a, b) as id_a",
            "greatest(a, b) as id_b",
            f"least({product}, 1D) as similarity",
        )
        .filter(F.round("similarity", DECIMALS) >= threshold)
    )


def compute_principal_direction(vectors: DataFrame) -> tuple[list[float], float]:
    """The unit vector with the greatest mean squared similarity to all vectors, and that mean.

    Tasks add up the vectors' outer products, so only a matrix of dimensions by dimensions is ever fetched. The sign
    makes the sum of the similarities non-negative. Without vectors the direction is empty.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (as_matrix(batch["vector"]) for batch in batches if batch.num_rows)
        totals = sum(
            np.vstack([block.T @ block, block.sum(axis=0)]) for block in blocks
        )
        if np.ndim(totals):
            yield pa.record_batch(
                {"cell": np.arange(totals.size), "total": totals.ravel()}
            )

    partial = vectors.select("vector").mapInArrow(moments, "cell bigint, total double")
    cells = (
        partial.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
    )
    if not cells.size:
        return [], 0.0
    totals = cells.reshape(-1, math.isqrt(cells.size))
    variances, directions = np.linalg.eigh(totals[:-1])
    direction = directions[:, -1] * math.copysign(1, directions[:, -1] @ totals[-1])
    return direction.tolist(), float(variances[-1] / variances.sum())


def standardize_series(positions: str, values: str, length: int) -> Column:
    """A sparse series as a centred unit vector, so that the similarity of two series is their Pearson correlation.

    ``positions`` and ``values`` are array columns; the other positions up to ``length`` count as 0. The series must
    not be constant.
    """

    @arrow_udf("array<double>")
    def standardize(where: pa.Array, what: pa.Array) -> pa.Array:
        dense = np.zeros((len(where), length))
        dense[pc.list_parent_indices(where).to_numpy(), where.flatten().to_numpy()] = (
            what.flatten().to_numpy()
        )
        dense -= dense.mean(axis=1, keepdims=True)
        return as_lists(dense / np.linalg.norm(dense, axis=1, keepdims=True))

    return standardize(positions, values)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long Arrow lists as the rows of a matrix."""
    cells = pc.list_flatten(lists).to_numpy()
    return cells.reshape(len(lists), cells.size // max(len(lists), 1))


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as Arrow lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _map_tiles(
    vectors: DataFrame,
    groups: Sequence[str],
    block_size: int,
    kernel: Callable[[_Tile], Iterator[pa.Table]],
    schema: str,
    unit_vectors: Callable[[pa.Table], np.ndarray] = lambda rows: as_matrix(
        rows["vector"]
    ),
) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("id")
        left = rows.filter(pc.less_equal(rows["block"], rows["other"]))
        right = rows.filter(pc.greater_equal(rows["block"], rows["other"]))
        if left.num_rows and right.num_rows:
            similarity = np.clip(unit_vectors(left) @ unit_vectors(right).T, -1, 1)
            is_diagonal = left.num_rows == rows.num_rows
            if is_diagonal:
                np.fill_diagonal(similarity, -np.inf)
            for part in kernel(_Tile(left, right, similarity, is_diagonal)):
                yield from part.to_batches()

    placed = (
        with_group_totals(
            vectors, groups, expr(f"ceil(count(*) / {block_size}) as blocks")
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(id), blocks) as block",
            "explode(sequence(0, blocks - 1)) as other",
        )
        .withColumn(
            "tile", expr("least(block, other) * blocks + greatest(block, other)")
        )
    )
    return placed.groupBy(*groups, "tile").applyInArrow(run, schema)
