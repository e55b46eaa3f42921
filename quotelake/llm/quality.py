"""Text quality classification using random-indexing word vectors and a small neural network.

Each word has a sparse random index vector determined by its hash. Its word vector is the sum of its neighbours' index
vectors over the whole corpus. Word shapes, such as "capitalised, five letters, ends in a comma", are embedded the same
way, which covers words too rare to have a useful vector of their own. A document is represented by the mean of these
vectors and the mean absolute difference between consecutive ones; the differences capture repetition, which mean
pooling alone cannot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from quotelake.llm.arrays import from_list_array, matrix_to_list_array, mix64, row_sums
from quotelake.llm.network import Network, train_network
from quotelake.llm.texts import NON_SPACE, Words, iter_text_batches, make_text_udf
from quotelake.llm.training import aggregate_count_matrix, sample_labelled_docs

_INDEX_SIGNS = (1, -1, 1, -1)
_SHAPE_SLOTS = 1 << 12
_CHUNK_WORDS = 1 << 12


def _get_shape_char(byte: int) -> str:
    """Map a byte to "a" (lowercase or non-ASCII), "A" (uppercase) or "0" (digit); other bytes map to themselves."""
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return "a"
    return "A" if character.isupper() else "0" if character.isdigit() else character


_SHAPE_LOOKUP = np.array([ord(_get_shape_char(byte)) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class WordVectors:
    """A broadcast table of unit vectors: hash buckets for word shapes, followed by hash buckets for words."""

    table: Broadcast
    dimensions: int

    @property
    def pooled_width(self) -> int:
        return 4 * self.dimensions + 1

    def pooled(self, text: Column | str) -> Column:
        """Return the pooled feature vector of each text, or all zeros if the text is null or has no words."""
        return make_text_udf(
            lambda texts: matrix_to_list_array(self.pool(texts)), "array<double>"
        )(text)

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Compute each text's mean vector and mean absolute difference for shapes and words, plus log word count."""
        table = self.table.value
        words = Words(texts, NON_SPACE, keep_case=True)
        prev_indices = np.arange(len(words.starts)) - _has_predecessor(words)
        features = []
        for _, buckets in _tokens(words, len(table)):
            sums, diffs = np.zeros((2, len(texts), self.dimensions))
            for start in range(0, len(buckets), _CHUNK_WORDS):
                chunk = slice(start, start + _CHUNK_WORDS)
                vectors = table.take(buckets[chunk], axis=0)
                offsets = np.clip(words.offsets - start, 0, len(vectors))
                sums += row_sums(vectors, offsets)
                diffs += row_sums(
                    np.abs(vectors - table.take(buckets[prev_indices[chunk]], axis=0)),
                    offsets,
                )
            features += [
                sums / np.maximum(words.counts, 1)[:, None],
                diffs / np.maximum(words.counts - 1, 1)[:, None],
            ]
        return np.column_stack([*features, np.log1p(words.counts)])


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier; see :func:`train_quality`."""

    vectors: WordVectors
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is high quality. Null texts and texts with no words score 0."""
        return make_text_udf(self._score_slice, "double")(text)

    def _score_slice(self, texts: list[bytes]) -> pa.Array:
        features = self.vectors.pool(texts)
        # Floating-point error in a matrix product depends on the batch; round so identical texts get identical scores.
        return pa.array(
            np.where(
                features.any(axis=1), self.network.probabilities(features).round(9), 0.0
            )
        )


def learn_word_vectors(
    docs: DataFrame, *, word_slots: int = 1 << 15, dimensions: int = 32
) -> WordVectors:
    """Learn word vectors from ``text`` by random indexing. ``word_slots`` and ``dimensions`` fix the table size."""

    def accumulate_neighbours(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for texts in iter_text_batches(batch["text"]):
            words = Words(texts, NON_SPACE, keep_case=True)
            bigram_mask = _has_predecessor(words)[1:].astype(np.int64)
            for hashes, buckets in _tokens(words, len(table)):
                row_offsets = buckets * dimensions
                col_indices = (
                    mix64(hashes).view(np.uint16).reshape(-1, 4).T % dimensions
                )
                for cols, sign in zip(col_indices, _INDEX_SIGNS):
                    np.add.at(
                        table.reshape(-1),
                        row_offsets[1:] + cols[:-1],
                        sign * bigram_mask,
                    )
                    np.add.at(
                        table.reshape(-1),
                        row_offsets[:-1] + cols[1:],
                        sign * bigram_mask,
                    )

    sums = aggregate_count_matrix(
        docs.select("text"),
        (_SHAPE_SLOTS + word_slots, dimensions),
        accumulate_neighbours,
    )
    unit_vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    # Quantise to multiples of 1/1024 so chunk sums are exact and pooled vectors do not depend on chunk boundaries.
    table = (np.round(unit_vectors * 1024) / 1024).astype(np.float32)
    return WordVectors(docs.sparkSession.sparkContext.broadcast(table), dimensions)


def train_quality(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000
) -> QualityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 means high quality).

    Word vectors are learned from all documents, including duplicate rows. The network is fitted on the pooled vectors
    of at most ``max_rows`` labelled documents; see :func:`sample_labelled_docs` for null and duplicate id handling.
    Other columns are ignored. If either class is missing, every text with words scores the fraction of positive labels.
    """
    vectors = learn_word_vectors(docs)
    sample = sample_labelled_docs(docs, labels, max_rows).select(
        "draw", "label", vectors.pooled("text").alias("features")
    )
    sample_table = sample.toArrow().sort_by("draw")
    features = from_list_array(sample_table["features"])[0].reshape(
        -1, vectors.pooled_width
    )
    return QualityModel(
        vectors, train_network(features, sample_table["label"].to_numpy())
    )


def _has_predecessor(words: Words) -> np.ndarray:
    mask = np.ones(len(words.starts) + 1, bool)
    mask[words.offsets] = False
    return mask[:-1]


def _tokens(words: Words, num_buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hashes and vector table row indices, first for the word shapes and then for the words."""
    shapes = np.minimum(words.lengths, 12).view(np.uint64)
    for byte_offset in (0, words.lengths // 2, words.lengths - 1):
        shapes = shapes << 8 | _SHAPE_LOOKUP[words.bytes[words.starts + byte_offset]]
    shapes, hashes = mix64(shapes), words.hashes()
    return [
        (shapes, (shapes % _SHAPE_SLOTS).view(np.int64)),
        (hashes, (hashes % (num_buckets - _SHAPE_SLOTS)).view(np.int64) + _SHAPE_SLOTS),
    ]
