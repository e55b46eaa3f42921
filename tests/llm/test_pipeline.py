from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from quotelake.llm.tokens import Tokeniser
from quotelake.sources.scratch import materialize
from tests.comparing import collect_rows
from tests.llm.corpus import (
    SCHEMAS,
    SYLLABLES,
    apply_to_texts,
    make_df_with_conflicting_columns,
    apply_random_edits,
    generate_toxic_text,
    prose,
    write_corpus,
)

CLEAN_DOC_IDS = range(200)
LABELLED_TOXIC_DOC_IDS = range(200, 260)
# Each stage must remove exactly these documents.
REJECTED_DOC_IDS_BY_STAGE = {
    "toxicity": [*LABELLED_TOXIC_DOC_IDS, 300],
    "language": [301, 302, 303],
    "near_duplicates": [304, 305, 7],
    "decontamination": [306],
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng, languages = Random(0), list(SYLLABLES)
    benchmark_question = prose(rng, 25)
    shared_passage = prose(rng, 55)
    texts = {
        n: prose(rng, rng.randint(80, 200), languages[n % 3]) for n in CLEAN_DOC_IDS
    }
    texts |= {n: f"{texts[n]} {shared_passage}" for n in CLEAN_DOC_IDS[::3]} | {
        9: prose(rng, 60_000)
    }
    texts |= {
        n: generate_toxic_text(rng, 100, languages[n % 3])
        for n in [*LABELLED_TOXIC_DOC_IDS, 300]
    }
    texts |= {
        301: None,
        302: "",
        303: "12 + 34",
        304: texts[1],
        305: apply_random_edits(rng, texts[2], 1),
    }
    texts |= {306: f"{prose(rng, 90)} {benchmark_question}"}
    documents = [
        (n, text, languages[n % 3], f"s{n % 7}", len(text or ""))
        for n, text in texts.items()
    ]
    documents += [documents[7], (None, prose(rng, 50), None, None, None)]
    labels = [
        (n, 1, int(n in LABELLED_TOXIC_DOC_IDS))
        for n in [*CLEAN_DOC_IDS, *LABELLED_TOXIC_DOC_IDS]
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return (
        write_corpus(
            corpus_dir,
            documents=documents,
            labels=labels,
            benchmark=[(1, benchmark_question)],
        ),
        documents,
    )


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, corpus):
    corpus_dir, documents = corpus
    docs_df = make_df_with_conflicting_columns(spark, SCHEMAS["documents"], documents)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        before, after = collect_rows(docs_df), collect_rows(filtered_df)
        assert filtered_df.dtypes == docs_df.dtypes and after <= before
        assert Counter(row[0] for row in (before - after).elements()) == Counter(
            REJECTED_DOC_IDS_BY_STAGE[name]
        ), name
        docs_df = filtered_df
    assert set(
        collect_rows(corpus_pipeline.pack(spark, docs_df, corpus_dir), "doc_id")
    ) == set(collect_rows(docs_df, "doc_id"))


def test_pipeline_packs_all_clean_tokens_and_retains_only_final_checkpoint(
    spark, corpus
):
    corpus_dir = corpus[0]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    token_counts = dict(
        corpus_pipeline.run(spark, corpus_dir)
        .groupBy("doc_id")
        .sum("n_tokens")
        .collect()
    )
    clean_texts = {
        doc_id: text
        for doc_id, text, *_ in corpus[1]
        if doc_id in (*CLEAN_DOC_IDS, None)
    }
    assert token_counts == dict(
        zip(clean_texts, apply_to_texts(spark, Tokeniser().count, clean_texts.values()))
    )
    assert (
        paths_before < set(checkpoint_dir.iterdir())
        and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_language_filter_without_labels_keeps_texts_containing_letters(spark, corpus):
    rows = [(n, text, None, None, None) for n, text in enumerate(["ka", "12", None])]
    filtered_df = corpus_pipeline.remove_unidentified(
        spark,
        make_df_with_conflicting_columns(spark, SCHEMAS["documents"], rows),
        corpus[0],
    )
    assert collect_rows(filtered_df, "text") == {("ka",): 1}
