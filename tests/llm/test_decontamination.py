from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random

import pytest

from quotelake.llm.decontamination import drop_contaminated, find_contamination
from quotelake.llm.queries import benchmark_contamination
from tests.comparing import assert_matches_sql, collect_rows
from tests.llm.corpus import (
    SCHEMAS,
    TEXTS_SCHEMA,
    make_df_with_conflicting_columns,
    plain_words,
    prose,
    write_corpus,
)

BENCHMARK_SCHEMA = SCHEMAS["benchmark"]
QUESTION = "How many sheep can ford the river before the wolf has counted them all?"


def brute_force_contamination(docs, items, window) -> Counter:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    results = Counter()
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words, matched_positions, matched_ids = plain_words(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(
                enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
            )
        ]
        results[
            doc_id,
            len(words),
            tuple((run[0], run[-1]) for run in runs),
            tuple(sorted(matched_ids)),
        ] += 1
    return results


def collect_contamination(spark, docs, items, **options) -> Counter:
    rows = find_contamination(
        make_df_with_conflicting_columns(spark, TEXTS_SCHEMA, docs),
        make_df_with_conflicting_columns(spark, BENCHMARK_SCHEMA, items),
        **options,
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.spans)), tuple(row.item_ids))
        for row in rows
    )


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (7, 2), (6, 9)])
def test_finds_all_windows_when_small_vocabulary_causes_hash_ties(spark, window, gram):
    random = Random(window)
    items = [
        (n, " ".join(random.choices("abc", k=size)))
        for n, size in enumerate([4, 5, 6, 8, 9, 10, 11, 40, 300])
    ]
    docs = [
        (n, " ".join(random.choices("abc", k=random.randint(0, 120))))
        for n in range(150)
    ]
    docs += [(200 + n, f"{random.choice(['', 'c b '])}{text}") for n, text in items]
    expected = brute_force_contamination(docs, items, window)
    assert (
        collect_contamination(spark, docs, items, window=window, gram=gram) == expected
    )
    assert 20 < sum(bool(spans) for _, _, spans, _ in expected) < len(docs)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    nine_words, ten_words = (
        " ".join(QUESTION.split()[2 : 2 + size]) for size in (9, 10)
    )
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (None, "Zoë"),
        (3, None),
        (4, " ?! "),
        (5, "x " * 50),
    ]
    docs = [
        (1, nine_words),
        (2, ten_words),
        (2, ten_words),
        (2, "other"),
        (None, ten_words.upper().replace(" ", "_")),
        (3, None),
        (4, ""),
    ]
    docs += [
        (5, "ZOË"),
        (6, "a zoë"),
        (7, f"{prose(Random(0), 100_000)} {QUESTION}"),
        (8, "x " * 3000),
    ]
    docs += [(9, QUESTION[:30]), (10, QUESTION[30:])]
    actual = collect_contamination(spark, docs, items)
    assert actual == brute_force_contamination(docs, items, 10)
    assert {doc_id for doc_id, _, spans, _ in actual if spans} == {2, None, 6, 7, 8}
    assert (
        collect_contamination(spark, docs[:3], [])
        == brute_force_contamination(docs[:3], [], 10)
        and collect_contamination(spark, [], items) == {}
    )


def test_drop_contaminated_preserves_columns_and_clean_rows_with_duplicate_ids(spark):
    docs_df = make_df_with_conflicting_columns(
        spark,
        TEXTS_SCHEMA,
        [
            (1, QUESTION),
            (1, "clean"),
            (None, QUESTION),
            (None, None),
            (2, "x"),
            (2, "x"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df,
        make_df_with_conflicting_columns(spark, BENCHMARK_SCHEMA, [(1, QUESTION)]),
    )
    assert clean_df.columns == docs_df.columns and collect_rows(
        clean_df
    ) == collect_rows(docs_df.filter("text is null or length(text) < 9"))


def test_query_matches_reference_sql(spark, data_dir, tmp_path):
    assert_matches_sql(spark, benchmark_contamination, data_dir)
    documents = [
        (n, text, None, None, None)
        for n, text in enumerate([QUESTION, None, "the wolf", "wolf"])
    ]
    items = [(9, QUESTION), (10, QUESTION), (100, "The wolf!")]
    assert_matches_sql(
        spark,
        benchmark_contamination,
        write_corpus(tmp_path, documents=documents, benchmark=items),
    )
