from __future__ import annotations

from collections import Counter
from itertools import combinations, count
from random import Random

import numpy as np
import pytest

from quotelake.llm import jaccard_join as join
from quotelake.llm.arrays import lengths_to_offsets
from quotelake.llm.divide_skip import InvertedIndex
from quotelake.llm.queries import near_duplicate_components
from tests.comparing import assert_matches_sql, collect_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    make_df_with_conflicting_columns,
    apply_random_edits,
    prose,
    spaced_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def brute_force_components(docs, size=5, percent=75) -> Counter:
    shingle_sets = []
    for _, text in docs:
        words = spaced_words(text)
        shingle_sets.append(
            {tuple(words[n : n + size]) for n in range(max(len(words) - size + 1, 1))}
            if words
            else set()
        )
    components = [{n} for n in range(len(docs))]
    link_counts = Counter()
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update((a, b))
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = [
        min((docs[n][0] for n in component if docs[n][0] is not None), default=None)
        for component in components
    ]
    return Counter(
        (docs[n][0], len(shingle_sets[n]), link_counts[n], component_ids[n])
        for n in range(len(docs))
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def test_divide_skip_returns_exactly_the_records_meeting_overlap_threshold():
    random = np.random.default_rng(0)
    # Neighbouring records share tokens, so most posting lists cover only a few pages, forcing the heap to skip.
    records = [
        np.union1d(n // 20 + random.integers(0, 12, 9), random.integers(900, 903, 2))
        for n in range(700)
    ]
    index = InvertedIndex(
        np.concatenate(records), lengths_to_offsets([len(record) for record in records])
    )
    for _ in range(300):
        query = np.unique(
            [*records[random.integers(700)], *random.integers(-5, 60, 5), 999]
        )
        threshold = int(random.integers(1, 12))
        eligible = random.random(700) < 0.8
        eligible[: random.integers(300)] = False
        overlaps = np.array([len(set(query) & set(record)) for record in records])
        expected = np.flatnonzero(eligible & (overlaps >= threshold))
        matches, counts = index.search(query, threshold, eligible)
        assert (matches.tolist(), counts.tolist()) == (
            expected.tolist(),
            overlaps[expected].tolist(),
        )


@pytest.mark.parametrize(
    ("size", "percent", "tile"), [(5, 75, 1 << 17), (5, 75, 1500), (2, 40, 4000)]
)
def test_links_and_components_match_brute_force(uncoalesced_spark, size, percent, tile):
    random = Random(1)
    hot_text = prose(random, 90)
    shared_passage = prose(random, 60)
    texts = [
        apply_random_edits(random, hot_text, random.randint(0, 3)) for _ in range(150)
    ]
    texts += [
        f"{shared_passage} {prose(random, random.randint(0, 40))}" for _ in range(60)
    ]
    texts += [make_numbered_words(start, start + 50) for start in range(0, 200, 5)]
    texts += [
        " ".join(random.choices("ab", k=random.randint(1, 40))) for _ in range(60)
    ]
    for base in (prose(random, random.randint(20, 120)) for _ in range(30)):
        texts += [
            apply_random_edits(random, base, random.randint(0, 2))
            for _ in range(random.randint(1, 3))
        ]
    docs = list(zip(random.sample(range(-500, 500), len(texts)), texts))
    docs_df = make_df_with_conflicting_columns(uncoalesced_spark, TEXTS_SCHEMA, docs)
    options = {"shingle_words": size, "min_percent": percent, "tile_shingles": tile}
    expected = brute_force_components(docs, size, percent)
    assert (
        collect_rows(join.jaccard_join(docs_df, **options), *RESULT_COLUMNS) == expected
    )
    components_df = join.jaccard_join(docs_df, count_links=False, **options).select(
        "doc_id", "component_id"
    )
    assert dict(components_df.collect()) == {
        doc_id: component_id for doc_id, *_, component_id in expected
    }


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = prose(Random(2), 150_000)
    docs = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "A b"),
        (6, "a\tB "),
        (7, "a b c"),
        (8, "É"),
        (9, "é"),
    ]
    docs += [
        (10, make_numbered_words(0, 7)),
        (11, make_numbered_words(0, 8)),
        (12, make_numbered_words(100, 178)),
        (13, make_numbered_words(100, 203)),
    ]
    docs += [
        (20, "twice"),
        (20, "twice"),
        (20, "another text"),
        (19, "another text"),
        (None, "a b"),
    ]
    docs += [
        (None, "nameless"),
        (None, "nameless"),
        (None, "alone"),
        (30, long_text),
        (31, f"new start {long_text}"),
    ]
    docs_df = make_df_with_conflicting_columns(spark, TEXTS_SCHEMA, docs)
    expected = brute_force_components(docs)
    assert collect_rows(join.jaccard_join(docs_df), *RESULT_COLUMNS) == expected
    assert (11, 4, 1, 10) in expected and (13, 99, 0, 13) in expected

    deduplicated_df = join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_rows(
        deduplicated_df
    ) <= collect_rows(docs_df)
    expected_ids = [1, 2, 3, 4, 5, 7, 8, 9, 10, 12, 13, 19, 20, 30, None, None]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )


def test_empty_input_returns_no_rows_and_preserves_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    assert (
        join.jaccard_join(
            make_df_with_conflicting_columns(spark, TEXTS_SCHEMA, [])
        ).collect()
        == []
        and spark.conf.get(config_key) == original_value
    )


@pytest.fixture
def tile_sizes(monkeypatch) -> Counter:
    """Record the number of shingle sets routed to each tile in each search."""
    sizes = Counter()
    original_links = join._links
    search_ids = count()

    def spy_links(sets, routes, min_percent):
        search_id = next(search_ids)
        sizes.update(
            (search_id, leader, *sorted(parts))
            for row in routes.collect()
            for leader, *parts in row.tiles
        )
        return original_links(sets, routes, min_percent)

    monkeypatch.setattr(join, "_links", spy_links)
    return sizes


def test_shared_passage_does_not_put_unrelated_documents_in_same_block(
    spark, tile_sizes
):
    originals = [
        f"{prose(Random(3), 60)} {make_numbered_words(100 * n, 100 * n + 60)}"
        for n in range(100)
    ]
    docs_df = make_df_with_conflicting_columns(
        spark,
        TEXTS_SCHEMA,
        enumerate([*originals, *(f"{text} more" for text in originals)]),
    )
    assert collect_rows(join.jaccard_join(docs_df), "n_links") == {(1,): 200} and set(
        tile_sizes.values()
    ) == {2}


def test_deduplicating_large_cluster_uses_few_tiles_per_document(spark, tile_sizes):
    random = Random(4)
    original = make_numbered_words(0, 200)
    docs_df = make_df_with_conflicting_columns(
        spark,
        TEXTS_SCHEMA,
        enumerate(
            [*(apply_random_edits(random, original, 4) for _ in range(2000)), original]
        ),
    )
    assert collect_rows(
        join.drop_near_duplicates(docs_df, tile_shingles=4000), "doc_id"
    ) == {(0,): 1}
    assert tile_sizes.total() < 5 * 2000 and max(tile_sizes.values()) < 50


def test_counting_links_in_large_cluster_searches_only_for_outliers(spark, tile_sizes):
    random = Random(5)
    original = make_numbered_words(0, 200)
    texts = [
        *(apply_random_edits(random, original, 2) for _ in range(2000)),
        *(apply_random_edits(random, original, 3) for _ in range(5)),
    ]
    joined_df = join.jaccard_join(
        make_df_with_conflicting_columns(spark, TEXTS_SCHEMA, enumerate(texts)),
        tile_shingles=4000,
    )
    assert collect_rows(
        joined_df.filter("doc_id < 2000"), "n_links", "component_id"
    ) == {(2004, 0): 2000}
    assert 0 < tile_sizes.total() < 5 * 2000 and max(tile_sizes.values()) < 50


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(spark, near_duplicate_components, data_dir)
