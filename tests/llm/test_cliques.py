from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from quotelake.llm.cliques import find_cliques
from tests.builders import make_df

SETS_SCHEMA = "set_id bigint, copies bigint, n_shingles bigint, family bigint, shingles array<bigint>"


def collect_cliques(
    spark, shingle_sets: list[tuple[int, set[int]]], percent: int
) -> dict[int, int]:
    sets_df = make_df(
        spark,
        SETS_SCHEMA,
        [
            (n, 1, len(shingles), family, sorted(shingles))
            for n, (family, shingles) in enumerate(shingle_sets)
        ],
    )
    return {
        row.set_id: row.clique
        for row in find_cliques(sets_df, sets_df, percent, part_shingles=500).collect()
    }


@pytest.mark.parametrize("percent", [40, 75])
def test_all_pairs_in_clique_meet_jaccard_threshold(spark, percent):
    random = Random(0)

    def make_variant(start: int) -> set[int]:
        base_shingles = random.sample(range(start, start + 60), random.randint(35, 60))
        return {
            *base_shingles,
            *random.sample(range(1000, 9000), random.randint(0, 12)),
        }

    shingle_sets = [(n % 2, make_variant(30 * (n % 2))) for n in range(600)]
    clique_by_set = collect_cliques(spark, shingle_sets, percent)
    assert set(clique_by_set.values()) == {0, 1} and 20 < len(clique_by_set) < len(
        shingle_sets
    )
    for (left_family, left), (right_family, right) in combinations(
        (shingle_sets[n] for n in clique_by_set), 2
    ):
        assert left_family != right_family or 100 * len(left & right) >= percent * len(
            left | right
        )


def test_bound_is_tight_and_small_or_dissimilar_families_have_no_clique(spark):
    def replace_shingles(start: int, count: int) -> set[int]:
        return {
            shingle + 1000 * (start <= shingle < start + count) for shingle in range(70)
        }

    similar_sets = [(0, replace_shingles(start, 5)) for start in range(0, 70, 5)]
    small_family = [(1, replace_shingles(0, 1))] * 2
    disjoint_sets = [(2, set(range(70 * n, 70 * n + 70))) for n in range(14)]
    clique_by_set = collect_cliques(
        spark,
        [*similar_sets, (0, replace_shingles(0, 6)), *small_family, *disjoint_sets],
        75,
    )
    assert clique_by_set == dict.fromkeys(range(len(similar_sets)), 0)
