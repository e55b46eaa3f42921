from __future__ import annotations

from collections import Counter
from math import exp, log
from random import Random

import pytest

from quotelake.llm.language import NgramFeatures, train_language_model
from quotelake.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    apply_to_texts,
    make_df_with_conflicting_columns,
    prose,
    read_rows_by_id,
)

EXAMPLE_SCHEMA = "text string, lang string"


def count_char_ngrams(text: str) -> Counter:
    padded = f" {text} "
    return Counter(
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    random = Random(0)
    rows = [
        (prose(random, 60, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    return train_language_model(
        make_df_with_conflicting_columns(
            spark,
            EXAMPLE_SCHEMA,
            [*rows, rows[0], (None, "xx"), ("ka", None), ("", "ka")],
        )
    )


def test_scores_match_naive_bayes_without_feature_hashing(spark):
    rows = [("abab cab", "x"), ("baba", "x"), ("cacb bc", "y")]
    model = train_language_model(
        make_df_with_conflicting_columns(spark, EXAMPLE_SCHEMA, rows).repartition(3)
    )
    texts = ["ab", "cb", "c a b", "zz"]
    for text, prediction in zip(texts, apply_to_texts(spark, model.predict, texts)):
        scores = {}
        for language, prior in (("x", 2 / 3), ("y", 1 / 3)):
            counts = sum(
                (
                    count_char_ngrams(example)
                    for example, label in rows
                    if label == language
                ),
                Counter(),
            )
            total = counts.total() + 0.1 * 2**18
            log_likelihood = sum(
                log((counts[ngram] + 0.1) / total)
                for ngram in count_char_ngrams(text).elements()
            )
            scores[language] = prior * exp(log_likelihood / 4)
        assert prediction.language == max(scores, key=scores.get)
        assert prediction.score == pytest.approx(
            max(scores.values()) / sum(scores.values()), rel=1e-4
        )


def test_ngrams_are_counted_once_across_chunks_and_never_span_texts():
    texts = [prose(Random(1), 20_000, "жи"), "ab", prose(Random(2), 9000)]
    ngram_counts = Counter(
        index
        for text_indices, _ in NgramFeatures().of([text.encode() for text in texts])
        for index in text_indices.tolist()
    )
    assert [ngram_counts[index] for index in range(3)] == [
        count_char_ngrams(text).total() for text in texts
    ]


def test_classifies_unseen_and_edge_case_texts(spark, model):
    random = Random(3)
    cases = [
        (prose(random, 8, language), language)
        for language in SYLLABLES
        for _ in range(10)
    ]
    cases += [(prose(random, 30, "жи").upper().replace(" ", "!! "), "жи")]
    cases += [(prose(random, 20_000, "ka") + " " + prose(random, 80_000, "öl"), "öl")]
    cases += [(text, "und") for text in (None, "", " 12 ?! ", "€ ½ 😀")]
    predictions = apply_to_texts(spark, model.predict, [text for text, _ in cases])
    assert [prediction.language for prediction in predictions] == [
        language for _, language in cases
    ]
    assert all(
        (
            prediction.score == 0
            if prediction.language == "und"
            else 0.9 < prediction.score <= 1
        )
        for prediction in predictions
    )
    assert model.languages == tuple(sorted(SYLLABLES))


def test_handles_ties_empty_input_and_too_many_languages(spark):
    tied_df = make_df_with_conflicting_columns(
        spark, EXAMPLE_SCHEMA, [("same", "b"), ("same", "a")]
    )
    assert apply_to_texts(spark, train_language_model(tied_df).predict, ["same"]) == [
        ("a", 0.5)
    ]
    assert apply_to_texts(
        spark, train_language_model(tied_df.limit(0)).predict, ["same"]
    ) == [("und", 0)]
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(tied_df, max_cells=2**18)


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    docs = read_rows_by_id(data_dir, "documents")
    rows = document_languages(spark, data_dir).collect()
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(docs) and sum(is_correct) >= 0.98 * len(is_correct) > 0
