"""Tests for behaviour shared by all corpus queries."""

from __future__ import annotations

from collections import Counter
from random import Random
from zlib import crc32

import pytest

from quotelake.llm import queries
from tests.comparing import collect_rows
from tests.llm.corpus import generate_toxic_text, prose, write_corpus

PER_DOCUMENT_QUERIES = [
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.near_duplicate_components,
    queries.document_languages,
    queries.licence_findings,
    queries.packed_sequences,
    queries.quality_scores,
    queries.document_shards,
]


@pytest.mark.parametrize(
    "query",
    [queries.page_main_texts, queries.nearest_embeddings, *PER_DOCUMENT_QUERIES],
)
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", [queries.page_main_texts, *PER_DOCUMENT_QUERIES])
def test_returns_one_result_per_input_row_with_nulls_and_duplicates(
    spark, tmp_path, query
):
    def add_duplicates_and_nulls(*rows):
        return [
            *rows,
            *rows,
            *((*row[:n], None, *row[n + 1 :]) for row in rows for n in range(len(row))),
        ]

    tables = {
        "documents": add_duplicates_and_nulls(
            (1, "ka ri to", "ka", "s", 8), (5, "", "öl", "s", 0)
        ),
        "labels": add_duplicates_and_nulls((1, 1, 0), (5, 0, 1)),
        "benchmark": add_duplicates_and_nulls((1, "ri to")),
        "pages": add_duplicates_and_nulls((1, "http://example.org", "<p>ka")),
    }
    input_rows = tables["pages" if query is queries.page_main_texts else "documents"]
    output_rows = query(spark, write_corpus(tmp_path, **tables)).collect()
    assert Counter(row[0] for row in output_rows) == Counter(
        row[0] for row in input_rows
    )


@pytest.mark.parametrize(
    ("query", "modulus", "remainder"),
    [
        (queries.toxicity_scores, 5, 0),
        (queries.document_languages, 3, 1),
        (queries.quality_scores, 3, 1),
    ],
)
def test_held_out_labels_and_sources_do_not_leak_into_scores(
    spark, tmp_path_factory, query, modulus, remainder
):
    rng = Random(0)
    texts = [
        generate_toxic_text(rng, 40, "öl") if n % 4 == 0 else prose(rng, 40)
        for n in range(200)
    ]
    held_out_ids = {
        n for n in range(200) if crc32(str(n).encode()) % modulus == remainder
    }

    def compute_scores(flipped_ids: set[int], source: str) -> Counter:
        class_ids = [int((n % 4 == 0) != (n in flipped_ids)) for n in range(200)]
        documents = [
            (n, text, ("ka", "öl")[class_ids[n]], source, 0)
            for n, text in enumerate(texts)
        ]
        labels = [(n, class_id, class_id) for n, class_id in enumerate(class_ids)]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
        )
        return collect_rows(query(spark, corpus_dir))

    baseline = compute_scores(set(), "one")
    assert (
        baseline == compute_scores(held_out_ids, "another")
        and {row[0] for row in baseline if row[1]} == held_out_ids
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.page_main_texts,
        queries.licence_findings,
        queries.toxicity_scores,
        queries.document_languages,
    ],
)
def test_scoring_plan_has_single_python_udf_and_no_hash_shuffle(
    spark, data_root, capsys, query
):
    query(spark, str(data_root / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == plan.count("apply(") == 1
        and "hashpartitioning" not in plan
    )
