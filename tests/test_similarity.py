"""Test vector search against dense matrix results, using small blocks so that groups span many tiles."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.operators import similarity
from quotelake.operators.components import with_component
from tests.builders import make_df


@pytest.fixture(scope="module")
def points():
    """Generate tightly clustered unit vectors with some duplicates, one dominant group and one singleton group."""
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((25, 24))[
        rng.integers(25, size=160)
    ] + 0.33 * rng.standard_normal((160, 24))
    vectors[10:30] = vectors[10]
    ids = [f"v{n:03}" for n in rng.permutation(160)]
    groups = np.array(["big"] * 140 + ["small"] * 17 + ["pair"] * 2 + ["alone"])
    return ids, groups, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture
def vectors(spark, points):
    ids, groups, matrix = points
    return make_df(
        spark,
        "id string, group string, vector array<double>",
        zip(ids, groups.tolist(), matrix.tolist()),
    )


@pytest.mark.parametrize("block_size", [2, 25, 1000])
def test_nearest_neighbours_are_exact(points, vectors, block_size):
    ids, groups, matrix = points
    scores, expected = matrix @ matrix.T, {}
    for a, vector_id in enumerate(ids):
        neighbours = sorted(
            (-round(scores[a, b], 9), ids[b], b)
            for b in np.flatnonzero(groups == groups[a])
            if b != a
        )
        expected |= {
            (vector_id, rank, neighbour_id): scores[a, b]
            for rank, (_, neighbour_id, b) in enumerate(neighbours[:3], 1)
        }
    rows = similarity.find_nearest_neighbours(
        vectors, ["group"], 3, block_size
    ).collect()
    assert {
        (row.id, row.position, row.neighbour): row.similarity for row in rows
    } == pytest.approx(expected)


@pytest.mark.parametrize("block_size", [25, 1000])
def test_similarity_graph_summary_preserves_degrees_and_connectivity(
    points, vectors, block_size
):
    ids, groups, matrix = points
    adjacency = (matrix @ matrix.T >= 0.9) & (groups[:, None] == groups)
    reachable = np.linalg.matrix_power(adjacency, len(ids))
    summary_df = similarity.summarize_similarity_graph(
        vectors, ["group"], 0.9, block_size
    )
    degrees = Counter(dict(summary_df.groupBy("id").agg(F.sum("links")).collect()))
    labels_df = with_component(
        vectors.select("id"), "id", summary_df.select("id", "anchor"), "label"
    )
    assert [degrees[vector_id] for vector_id in ids] == (
        adjacency.sum(axis=1) - 1
    ).tolist()
    assert dict(labels_df.collect()) == {
        vector_id: min(np.array(ids)[reachable[n]]) for n, vector_id in enumerate(ids)
    }


@pytest.mark.parametrize("block_size", [8, 1000])
def test_lsh_has_high_recall_without_duplicates_or_false_positives(
    points, vectors, block_size
):
    ids, _, matrix = points
    scores = matrix @ matrix.T
    expected = {
        (ids[a], ids[b]): scores[a, b]
        for a, b in np.argwhere(scores >= 0.9)
        if ids[a] < ids[b]
    }
    rows = similarity.find_similar_pairs(vectors, 0.9, block_size=block_size).collect()
    actual = {(row.id_a, row.id_b): row.similarity for row in rows}
    assert len(rows) == len(actual) >= 0.98 * len(expected) > 300
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


def test_lsh_band_shuffle_excludes_vector_column(vectors, capsys):
    similarity.find_similar_pairs(vectors, 0.9).explain("formatted")
    band_inputs = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("Input") and "band#" in line
    ]
    assert band_inputs and not any("vector" in line for line in band_inputs)


def test_principal_direction_matches_svd(points, vectors):
    matrix = points[2]
    _, singular_values, singular_vectors = np.linalg.svd(matrix)
    direction, explained_ratio = similarity.compute_principal_direction(
        vectors.repartition(5)
    )
    assert abs(singular_vectors[0] @ direction) == pytest.approx(1)
    assert (matrix @ direction).sum() > 0
    assert explained_ratio == pytest.approx(singular_values[0] ** 2 / len(matrix))
