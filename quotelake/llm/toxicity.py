"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. A document is split into windows, and each
window is compressed with both. A window is a hit if the toxic dictionary compresses it better by a calibrated number
of bytes. The probability comes from the hit count relative to that expected for ordinary text of the same length.

Abuse is often one word in fifty, a signal that chance matches in general-purpose dictionaries would mask. Each word
is therefore encoded as two eight-byte codes, one for the word and one for its stem, so only words and stems match.
Each dictionary holds the words and stems that are significantly more common in its own class than in the other.
Stems let it generalise to forms of an insult that are absent from the training data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, compress, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from quotelake.llm.arrays import mix64, lengths_to_offsets, concat_ranges, row_sums
from quotelake.llm.texts import (
    ALPHANUMERIC,
    Words,
    hash_ngrams,
    iter_text_batches,
    make_text_udf,
)
from quotelake.llm.training import (
    sample_labelled_docs,
    log_loss,
    prior_logit,
    sigmoid,
    smooth_labels,
)
from quotelake.sources.scratch import materialize

_CODE_BYTES = 8
_STEM_BYTES = 6
_FOLDS = 5
_TEXT_BATCH_SIZE = 256
# Candidate minimum log-likelihood ratios for adding a word to a dictionary. Small training sets need a low one.
_SIGNIFICANCE_THRESHOLDS = (9.0, 6.0, 4.0)
# One text may contain several forms of a stem, so stems reach higher ratios by chance than words do.
_STEM_SIGNIFICANCE_THRESHOLD = 14.0
_GAIN_THRESHOLDS = (2, 3, 4, 6, 8, 12)
# Chance hits cluster in some languages and topics, so the baseline may need to be a multiple of their mean rate.
_RATE_FACTORS = (1, 2, 4, 8)
# Zstandard stores a block uncompressed unless it shrinks by several bytes. This padding makes every window shrink.
_TAIL_PADDING = b"\xff" * 24


class Dictionaries(NamedTuple):
    """The contents of the two compression dictionaries, and the number of words per window."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def gains(
        self, keys: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes the toxic dictionary saves over the ordinary one per window, as a ragged array by text."""
        counts = -(-np.diff(offsets) // self.window_words)
        starts = np.repeat(offsets[:-1], counts) + self.window_words * concat_ranges(
            np.zeros_like(counts), counts
        )
        ends = np.minimum(starts + self.window_words, np.repeat(offsets[1:], counts))
        codes = encode_word_keys(keys)
        encoded = codes.tobytes()
        width = codes.shape[1] * _CODE_BYTES
        bounds = zip((starts * width).tolist(), (ends * width).tolist())
        windows = [encoded[start:end] + _TAIL_PADDING for start, end in bounds]
        gains = _compressed_lengths(windows, self.ordinary) - _compressed_lengths(
            windows, self.toxic
        )
        return gains, lengths_to_offsets(counts)


class Calibration(NamedTuple):
    """The gain threshold per hit, the hits per window of ordinary text, and the logistic regression coefficients."""

    threshold: int
    ordinary_rate: float
    intercept: float = 0.0
    slope: float = 0.0

    def evidence(self, gains: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the smoothed log ratio of each text's observed hits to the hits expected for its length."""
        return np.log1p(_count_hits(gains, offsets, self.threshold)) - np.log1p(
            self.ordinary_rate * np.diff(offsets)
        )

    def probabilities(self, gains: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.slope * self.evidence(gains, offsets))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier; see :func:`train_toxicity`."""

    dictionaries: Dictionaries
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, using all of its windows without truncation.

        Null and empty texts have no hits, so they score like a short ordinary text. Identical texts score the same.
        """
        return make_text_udf(self._score_slice, "double")(text)

    def _score_slice(self, texts: list[bytes]) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        return pa.array(
            self.calibration.probabilities(
                *self.dictionaries.gains(hash_words(words), words.offsets)
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
    window_words: int = 32,
    dictionary_codes: int = 8192,
) -> ToxicityModel:
    """Train a classifier on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Training uses a sample of untruncated labelled texts, limited to ``max_rows`` rows and ``max_bytes`` in total; see
    :func:`sample_labelled_docs` for null and duplicate ids. The significance threshold, gain threshold and
    probabilities are all calibrated by cross-validation. Unless both classes are present, every text gets the smoothed
    prior probability of the toxic class, which is below 0.5 when there are no labels.
    """
    texts, classes = _collect_keys(
        sample_labelled_docs(docs, labels, max_rows), max_bytes
    )
    if len(set(classes)) < 2:
        return ToxicityModel(
            Dictionaries(b"", b"", window_words),
            Calibration(1, 0.0, prior_logit(classes)),
        )

    occurrences = _TermOccurrences(texts)
    folds = np.arange(len(texts)) % _FOLDS

    def build_dictionaries(train_mask: np.ndarray) -> list[Dictionaries]:
        """Build one dictionary pair per significance threshold."""
        ordinary, toxic = (
            occurrences.counts(train_mask & (classes == label)) for label in (0, 1)
        )
        return [
            Dictionaries(
                occurrences.typical_codes(toxic, ordinary, significance)[
                    -dictionary_codes:
                ].tobytes(),
                occurrences.typical_codes(ordinary, toxic, significance)[
                    -dictionary_codes:
                ].tobytes(),
                window_words,
            )
            for significance in _SIGNIFICANCE_THRESHOLDS
        ]

    def iter_out_of_fold_gains() -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
        for fold in np.unique(folds):
            pairs = build_dictionaries(folds != fold)
            for held_out in map(
                _flatten_with_offsets,
                batched(compress(texts, folds == fold), _TEXT_BATCH_SIZE),
            ):
                yield [pair.gains(*held_out) for pair in pairs]

    fits = []
    oof_labels = classes[np.argsort(folds, kind="stable")]
    for batches in zip(*iter_out_of_fold_gains()):
        n_windows = np.concatenate([np.diff(offsets) for _, offsets in batches])
        fits.append(
            _calibrate(
                np.concatenate([gains for gains, _ in batches]),
                lengths_to_offsets(n_windows),
                oof_labels,
            )
        )
    best = np.argmin([loss for loss, _ in fits])
    return ToxicityModel(
        build_dictionaries(np.ones(len(texts), bool))[best], fits[best][1]
    )


def hash_words(words: Words) -> np.ndarray:
    """Hash each word to a 64-bit key. The upper 32 bits depend only on the stem (the word's first six bytes)."""
    return words.prefix_hashes(_STEM_BYTES) << 32 | words.hashes() >> 32


def encode_word_keys(keys: np.ndarray) -> np.ndarray:
    """Encode each key as a (word code, stem code) row for compression."""
    return np.column_stack([mix64(keys), mix64(keys >> 32)])


class _TermCounts(NamedTuple):
    words: np.ndarray
    stems: np.ndarray


class _TermOccurrences:
    """An index of the words and stems that occur in each text."""

    def __init__(self, texts: list[np.ndarray]):
        vocabulary, self._word, self._text = _find_word_occurrences(texts)
        self._word_codes, stems = encode_word_keys(vocabulary).T
        self._stem_codes, self._stem_of = np.unique(stems, return_inverse=True)

    def counts(self, text_mask: np.ndarray) -> _TermCounts:
        """Count terms in the texts selected by ``text_mask``. A stem unique to one text counts once for all forms."""
        is_selected = text_mask[self._text]
        word = self._word[is_selected]
        text = self._text[is_selected]
        stem = self._stem_of[word]
        text_by_stem = np.zeros(len(self._stem_codes), text.dtype)
        text_by_stem[stem] = text
        is_shared = (
            np.bincount(stem[text != text_by_stem[stem]], minlength=len(text_by_stem))
            > 0
        )
        stems = np.bincount(stem, minlength=len(text_by_stem))
        return _TermCounts(
            np.bincount(word, minlength=len(self._word_codes)),
            np.where(is_shared, stems, stems > 0),
        )

    def typical_codes(
        self, target: _TermCounts, other: _TermCounts, significance: float
    ) -> np.ndarray:
        words = self._word_codes[
            _select_discriminative_terms(target.words, other.words, significance)
        ]
        return np.concatenate(
            [
                words,
                self._stem_codes[
                    _select_discriminative_terms(
                        target.stems, other.stems, _STEM_SIGNIFICANCE_THRESHOLD
                    )
                ],
            ]
        )


def _collect_keys(
    sample: DataFrame, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the word keys and labels of as many texts as fit in ``max_bytes``, ordered by ``draw``."""
    with_size = sample.withColumn("size", coalesce(octet_length("text"), lit(0)))
    materialized = materialize(with_size.filter(col("size") <= max_bytes))
    sizes = materialized.select("draw", "size").toArrow().sort_by("draw")
    over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_bytes
    ]
    rows = (
        materialized.filter(col("draw") < int(over_limit[0]))
        if len(over_limit)
        else materialized
    ).toArrow()
    texts = []
    for batch in iter_text_batches(rows["text"]):
        words = Words(batch, ALPHANUMERIC)
        texts += np.split(hash_words(words), words.offsets[1:-1])
    order = np.argsort(rows["draw"].to_numpy())
    return [texts[row] for row in order], rows["label"].to_numpy()[order]


def _flatten_with_offsets(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(texts), lengths_to_offsets([len(keys) for keys in texts])


def _find_word_occurrences(
    texts: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, plus the word index and text index of each word's first occurrence in each text.

    These occurrences are deduplicated across texts by their surrounding trigram, keeping the earliest. Otherwise a few
    duplicates of one toxic text would make all of its rare words look toxic.
    """
    first_indices = [
        np.unique(keys, return_index=True)[1].astype(np.int32) for keys in texts
    ]
    trigrams, offsets = _flatten_with_offsets(
        [
            hash_ngrams(np.pad(keys, 1), 3)[idx]
            for keys, idx in zip(texts, first_indices)
        ]
    )
    is_first = _is_first_occurrence(trigrams)
    del trigrams
    word_keys = np.concatenate([keys[idx] for keys, idx in zip(texts, first_indices)])[
        is_first
    ]
    vocabulary = np.unique(word_keys)
    word_indices = np.searchsorted(vocabulary, word_keys).astype(np.int32)
    return (
        vocabulary,
        word_indices,
        np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))[is_first],
    )


def _is_first_occurrence(hashes: np.ndarray) -> np.ndarray:
    """Flag each hash's first occurrence. Works in 16 buckets to limit memory, as sorting makes several copies."""
    buckets = hashes.astype(np.uint8) % 16
    is_first = np.zeros(len(hashes), bool)
    for bucket in range(16):
        indices = np.flatnonzero(buckets == bucket)
        is_first[indices[np.unique(hashes[indices], return_index=True)[1]]] = True
    return is_first


def _select_discriminative_terms(
    target: np.ndarray, other: np.ndarray, significance: float
) -> np.ndarray:
    """Return indices of terms overrepresented in the target class, strongest last, where zstd matches cost least."""
    prior = (target.sum() + 1) / (target.sum() + other.sum() + 2)
    totals = np.maximum(target + other, 1)
    log_ratio = target * np.log(np.maximum(target, 1) / (totals * prior))
    log_ratio += other * np.log(np.maximum(other, 1) / (totals * (1 - prior)))
    # With large counts even a slight difference is significant, so a term must also raise the odds tenfold.
    selected = np.flatnonzero(
        (log_ratio >= significance) & (target * (1 - prior) >= 10 * other * prior)
    )
    return selected[np.argsort(log_ratio[selected], kind="stable")]


def _compressed_lengths(windows: list[bytes], content: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=4,
    )
    padding = bytes(_CODE_BYTES)
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _count_hits(gains: np.ndarray, offsets: np.ndarray, threshold: int) -> np.ndarray:
    """Count the hits in each text. A window whose gain is n times the threshold counts as n hits."""
    return row_sums(np.maximum(gains, 0) // threshold, offsets)


def _calibrate(
    gains: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> tuple[float, Calibration]:
    """Grid-search the gain threshold and baseline rate, returning the lowest log loss and its calibration."""
    targets = smooth_labels(classes)
    is_ordinary = classes == 0
    ordinary_windows = max(np.diff(offsets)[is_ordinary].sum(), 1)
    fits = []
    for threshold, factor in product(_GAIN_THRESHOLDS, _RATE_FACTORS):
        rate = factor * float(
            _count_hits(gains, offsets, threshold)[is_ordinary].sum() / ordinary_windows
        )
        evidence = Calibration(threshold, rate).evidence(gains, offsets)
        intercept, slope = _fit_logistic_regression(evidence, targets)
        fits.append(
            (
                log_loss(intercept + slope * evidence, targets),
                Calibration(threshold, rate, intercept, slope),
            )
        )
    return min(fits)


def _fit_logistic_regression(
    values: np.ndarray, targets: np.ndarray, ridge: float = 0.01, steps: int = 25
) -> list[float]:
    """Fit a logistic regression with Newton's method and return its intercept and slope."""
    design = np.column_stack([np.ones(len(values)), values])
    coefficients = np.zeros(2)
    for _ in range(steps):
        predicted = sigmoid(design @ coefficients)
        hessian = (design.T * predicted * (1 - predicted)) @ design + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (predicted - targets) + ridge * coefficients
        )
        coefficients -= step / max(1.0, np.abs(step).max() / 2)
    return coefficients.tolist()
