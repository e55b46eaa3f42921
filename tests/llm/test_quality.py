from __future__ import annotations

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from quotelake.llm.network import train_network
from quotelake.llm.quality import learn_word_vectors, train_quality
from quotelake.llm.queries import quality_scores
from quotelake.llm.training import sigmoid
from tests.llm.corpus import (
    LABELS_SCHEMA,
    TEXTS_SCHEMA,
    apply_to_texts,
    make_df_with_conflicting_columns,
    prose,
    read_rows_by_id,
)


def junk(random: Random, words: int) -> str:
    text = prose(random, words)
    repetitive_text = " ".join(
        word for word in text.split()[: words // 10 + 1] for _ in range(10)
    )
    return random.choice(
        [text.upper().replace(" ", "?? "), text.replace(" ", " ~ "), repetitive_text]
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(0)
    texts = [
        (prose if doc_id % 3 else junk)(rng, rng.randint(20, 200))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    docs = [*enumerate(texts), (1, texts[1]), (None, "no id"), (900, None)]
    return make_df_with_conflicting_columns(
        spark, TEXTS_SCHEMA, docs
    ), make_df_with_conflicting_columns(
        spark, LABELS_SCHEMA, [*labels, labels[0], (None, 1), (4, None), (900, 0)]
    )


def test_words_with_same_context_have_same_vector(spark):
    docs_df = make_df_with_conflicting_columns(
        spark,
        TEXTS_SCHEMA,
        enumerate(["the cat sleeps", "the dog sleeps", "a stone falls", None]),
    )
    vectors = learn_word_vectors(docs_df.repartition(3))
    cat, dog, stone = vectors.pool([b"cat", b"dog", b"stone"])[
        :, 2 * vectors.dimensions : 3 * vectors.dimensions
    ]
    assert (
        cat.tolist() == dog.tolist()
        and cat @ cat == pytest.approx(1, abs=0.01)
        and cat @ stone < 0.6
    )
    assert (
        learn_word_vectors(docs_df.coalesce(1)).table.value == vectors.table.value
    ).all()


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = train_network(features[:1000], labels[:1000])
    assert (
        np.mean((network.probabilities(features[1000:]) >= 0.5) == labels[1000:]) > 0.93
    )


def test_temperature_scaling_calibrates_overconfident_network():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(2500, 30))
    true_probabilities = sigmoid(features[:, 0])
    network = train_network(
        features[:500], (rng.random(500) < true_probabilities[:500]).astype(int)
    )
    calibrated_mse, uncalibrated_mse = (
        np.mean((model.probabilities(features[500:]) - true_probabilities[500:]) ** 2)
        for model in (network, replace(network, temperature=1.0))
    )
    assert network.temperature > 1 and calibrated_mse < uncalibrated_mse / 2


def test_scores_unseen_and_edge_case_texts(spark, examples):
    rng = Random(2)
    good_texts = [prose(rng, rng.randint(30, 300)) for _ in range(40)]
    bad_texts = [
        *(junk(rng, rng.randint(30, 300)) for _ in range(40)),
        good_texts[0] + " KA?? RITO??" * 30_000,
    ]
    scores = apply_to_texts(
        spark,
        train_quality(*examples).score,
        [*good_texts, *bad_texts, good_texts[0], None, "", " \n"],
    )
    assert all(0.5 < score <= 1 for score in scores[:40]) and all(
        0 <= score < 0.5 for score in scores[40:81]
    )
    assert scores[81:] == [scores[0], 0, 0, 0]


def test_score_falls_back_to_class_prior_with_fewer_than_two_classes(spark, examples):
    docs_df, labels_df = examples
    assert apply_to_texts(
        spark, train_quality(docs_df.limit(0), labels_df).score, ["ka"]
    ) == pytest.approx([1 / 3])
    assert apply_to_texts(
        spark,
        train_quality(docs_df, labels_df.filter("doc_id in (1, 2)")).score,
        ["ka"],
    ) == pytest.approx([3 / 5])


def test_held_out_sample_documents_have_high_recall_per_class(spark, data_dir):
    labels = read_rows_by_id(data_dir, "labels")
    rows = quality_scores(spark, data_dir).collect()
    outcomes = [
        (row.predicted, labels[row.doc_id]["quality"])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) == len(read_rows_by_id(data_dir, "documents"))
    assert all(
        outcomes.count((label, label)) >= 9 * outcomes.count((1 - label, label))
        for label in (0, 1)
    )
