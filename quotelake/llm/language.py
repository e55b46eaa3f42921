"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from quotelake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from quotelake.llm.texts import iter_text_batches, make_text_udf
from quotelake.llm.training import aggregate_count_matrix

UNDETERMINED = "und"

_CHUNK_CHARACTERS = 1 << 15
# Map ASCII digits, punctuation and whitespace to a space, since they carry little language signal.
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


class NgramFeatures(NamedTuple):
    """Feature extractor that hashes all n-grams of 1 to ``longest`` lower-cased characters to ``bits`` bits."""

    longest: int = 4
    bits: int = 18

    def of(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and hash bucket of every n-gram, in chunks of bounded size regardless of text length."""
        normalised = [
            b" ".join([b"", *text.translate(_LETTERS_ONLY).split(), b""])
            for text in texts
        ]
        lowercased = [text.decode(errors="replace").lower() for text in normalised]
        code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), np.uint32)
        offsets = lengths_to_offsets([len(text) for text in lowercased])
        for start in range(0, len(code_points), _CHUNK_CHARACTERS):
            chunk = code_points[start : start + _CHUNK_CHARACTERS + self.longest - 1]
            text_indices = offsets_to_row_indices(
                np.clip(offsets, start, start + len(chunk))
            )
            hashes = np.ones(min(len(chunk), _CHUNK_CHARACTERS), np.uint64)
            for shift in range(min(self.longest, len(chunk))):
                ngram_ends = slice(shift, shift + _CHUNK_CHARACTERS)
                hashes = (
                    hashes[: len(chunk) - shift] ^ chunk[ngram_ends]
                ) * GOLDEN_RATIO_64
                same_text = text_indices[: len(hashes)] == text_indices[ngram_ends]
                yield text_indices[ngram_ends][same_text], (
                    hashes[same_text] >> (64 - self.bits)
                ).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. ``log_probabilities`` has one row per hash bucket and one column per language."""

    languages: tuple[str, ...]
    grams: NgramFeatures
    log_priors: np.ndarray
    log_probabilities: Broadcast

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``language`` of the full text and its posterior probability, ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the language whose name sorts first.
        """
        return make_text_udf(
            self._predict_slice, "struct<language: string, score: double>"
        )(text)

    def _predict_slice(self, texts: list[bytes]) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.array(
                [any(map(str.isalpha, text.decode(errors="replace"))) for text in texts]
            )
            # Rescale the log-likelihood, since each character was counted once per n-gram length.
            log_joint = (
                self.log_priors + self._log_likelihoods(texts) / self.grams.longest
            )[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["language", "score"]
        )

    def _log_likelihoods(self, texts: list[bytes]) -> np.ndarray:
        """Multiply the sparse matrix of per-text n-gram counts by the dense matrix of log-probabilities."""
        weights = self.log_probabilities.value
        totals = np.zeros((len(texts), len(self.languages)))
        row_starts = np.arange(len(texts) + 1) << self.grams.bits
        for text_indices, buckets in self.grams.of(texts):
            flat_indices, counts = np.unique(
                text_indices << self.grams.bits | buckets, return_counts=True
            )
            terms = (
                weights.take(flat_indices & (len(weights) - 1), axis=0)
                * counts[:, None]
            )
            totals += row_sums(terms, np.searchsorted(flat_indices, row_starts))
        return totals


def train_language_model(
    docs: DataFrame,
    *,
    grams: NgramFeatures = NgramFeatures(),
    smoothing: float = 0.1,
    max_cells: int = 1 << 25,
) -> LanguageModel:
    """Train a classifier on ``docs`` by counting the n-grams of each full ``text`` per ``lang``.

    Rows with a null in either column are skipped, duplicate rows count each time, and other columns are ignored.
    Raises ``ValueError`` rather than dropping languages if the broadcast matrix would exceed ``max_cells`` cells.
    """
    examples = docs.select("text", "lang").dropna()
    max_languages = max_cells >> grams.bits
    n_docs = dict(
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(n_docs) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages: hash the n-grams to fewer bits, or raise max_cells"
        )
    language_to_index = {language: index for index, language in enumerate(n_docs)}

    def add_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        language_indices = np.array(
            [language_to_index[language] for language in batch["lang"].to_pylist()]
        )
        offset = 0
        for texts in iter_text_batches(batch["text"]):
            for rows, buckets in grams.of(texts):
                np.add.at(
                    counts.reshape(-1),
                    buckets * len(language_to_index) + language_indices[offset:][rows],
                    1,
                )
            offset += len(texts)

    shape = (1 << grams.bits, len(n_docs))
    counts = (
        aggregate_count_matrix(examples, shape, add_counts)
        if n_docs
        else np.zeros(shape)
    ) + smoothing
    log_probabilities = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    log_priors = np.log(np.array(list(n_docs.values())) / sum(n_docs.values()))
    return LanguageModel(
        tuple(n_docs),
        grams,
        log_priors,
        docs.sparkSession.sparkContext.broadcast(log_probabilities),
    )
