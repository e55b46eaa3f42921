"""Convert texts to NumPy arrays of bytes and word hashes, in size-bounded batches of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from quotelake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

# Tokenisation alphabets: each lists the UTF-8 bytes that can be part of a word.
NON_SPACE = bytes(byte for byte in range(256) if byte not in b" \t\n\v\f\r")
ALPHANUMERIC = bytes(byte for byte in range(256) if byte >= 0x80 or chr(byte).isalnum())

_SLICE_BYTES = 1 << 18
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_text_udf(
    batch_fn: Callable[[list[bytes]], pa.Array], return_type: str | pa.DataType
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that passes batches of texts to ``batch_fn``, which must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in iter_text_batches(texts)])

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(
        apply,
        return_type if isinstance(return_type, str) else from_arrow_type(return_type),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    The default suits narrow rows. With full texts, the JVM and Python buffers would use hundreds of megabytes per task.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_text_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield batches of UTF-8 texts small enough to fit in the CPU cache, treating null as empty.

    Texts are never split: a batch ends with the text that reaches the size limit.
    """
    batch, batch_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        batch.append(text.as_py() or b"")
        batch_bytes += len(batch[-1])
        if batch_bytes >= _SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


class Words:
    """The words of a batch of texts, indexed consecutively. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``.

    A word is a maximal run of bytes from ``alphabet``. ASCII letters are lowercased unless ``keep_case`` is set.
    """

    def __init__(self, texts: list[bytes], alphabet: bytes, keep_case: bool = False):
        delimiters = bytes(range(256)).translate(None, alphabet)
        translation_table = bytes.maketrans(
            alphabet + delimiters,
            (alphabet if keep_case else alphabet.lower()).ljust(256),
        )
        # Pad the buffer so that an eight-byte read from any position in a word stays in bounds.
        self.bytes = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
        )
        in_word = self.bytes != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = self._hash_eight_bytes(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = self._hash_eight_bytes(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_words] += row_sums(tail_hashes, lengths_to_offsets(tail_counts))
        return hashes

    def prefix_hashes(self, prefix_length: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``prefix_length`` bytes. ``prefix_length`` must be at most 8."""
        return self._hash_eight_bytes(
            self.starts, np.minimum(self.lengths, prefix_length)
        )

    def spell(self, indices: np.ndarray) -> pa.StringArray:
        """Return the words at ``indices`` as strings."""
        lengths = self.lengths[indices]
        data = self.bytes[concat_ranges(self.starts[indices], lengths)]
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(indices), pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def _hash_eight_bytes(
        self, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        uint64_view = np.ndarray(len(self.bytes) - 7, "<u8", self.bytes, strides=1)
        return mix64(
            (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of ``ngram_size`` consecutive values. The caller must skip n-grams that span two texts."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = np.full(num_ngrams, ngram_size, np.uint64)
    for offset in range(ngram_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)
