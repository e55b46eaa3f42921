"""Detect benchmark contamination in a corpus using winnowing.

In each window of words, the k-gram with the minimum hash is selected as a fingerprint (Schleimer, Wilkerson and Aiken,
2003). The selection depends only on the window, so a document and a benchmark item that share a window share a
fingerprint. The two sides are joined on fingerprint, each hit is expanded to its surrounding windows, and those are
compared exactly. There are no false negatives, and hash collisions cause no false positives.

The corpus is scanned once and never shuffled: before the join, a size-capped Bloom filter drops nearly all fingerprints
that are not in the benchmark. A larger benchmark only raises the filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    collect_set,
    expr,
    inline,
    inline_outer,
    monotonically_increasing_id,
)

from quotelake.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from quotelake.llm.bit_filter import BitFilter
from quotelake.llm.identity import document_key, apply_removals
from quotelake.llm.texts import ALPHANUMERIC, Words, hash_ngrams, make_text_udf
from quotelake.operators.relational import join_null_safe
from quotelake.sources.scratch import materialize

_WINNOWED_SCHEMA = (
    "struct<n_words: bigint, marks: array<struct<fingerprint: bigint, length: int, start: bigint, "
    "context: array<string>>>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find runs of ``window`` words shared by ``docs`` (``doc_id``, ``text``) and ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An item shorter than
    ``window`` is treated as one window, and an item with no words matches nothing. Return one row per input row:

    - ``doc_id``, and ``key`` as in :func:`document_key`;
    - ``n_words``, 0 for a null text;
    - ``spans``, the maximal runs of words covered by matching windows, as zero-based ``first`` and ``last`` indices;
    - ``item_ids``, the distinct items with a matching window. An item with a null id contributes only to the spans.

    Texts are never truncated. Duplicate rows and null ids are processed like any other row, other columns are ignored,
    and either table may be empty.
    """
    if window < 1 or gram < 1:
        raise ValueError("a window and a gram need at least one word")

    def winnow_items(texts: list[bytes]) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        window_sizes = np.clip(words.counts, 1, window)
        return _winnow_fingerprints(
            words,
            np.unique(window_sizes).tolist(),
            gram,
            lambda length, rows, _: window_sizes[rows] == length,
        )

    items = benchmark.select(
        "item_id",
        inline_outer(make_text_udf(winnow_items, _WINNOWED_SCHEMA)("text")["marks"]),
    )
    item_fingerprints = materialize(items.filter("fingerprint is not null"))
    lengths = [
        length for (length,) in item_fingerprints.select("length").distinct().collect()
    ] or [window]
    bloom_filter = BitFilter(
        item_fingerprints.select("fingerprint"), bits_per_hash=2048
    )

    def winnow_documents(texts: list[bytes]) -> pa.Array:
        return _winnow_fingerprints(
            Words(texts, ALPHANUMERIC),
            lengths,
            gram,
            lambda _, __, hashes: bloom_filter.may_hold(hashes),
        )

    winnowed = docs.select(
        document_key(),
        make_text_udf(winnow_documents, _WINNOWED_SCHEMA)("text").alias("winnowed"),
    )
    scanned = materialize(
        winnowed.select(
            "key", "winnowed.*", monotonically_increasing_id().alias("row_id")
        )
    )

    fingerprints = item_fingerprints.select("fingerprint").distinct()
    hits = join_null_safe(
        scanned.select("row_id", inline("marks")), fingerprints, ["fingerprint"]
    )
    passages = (
        _expand_to_windows(item_fingerprints, "item_id")
        .groupBy("passage")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    matches = _merge_match_spans(
        join_null_safe(_expand_to_windows(hits, "row_id"), passages, ["passage"])
    )
    return scanned.join(matches, "row_id", "left").select(
        "key.doc_id",
        "key",
        "n_words",
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_contamination` finds a match, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, **options).filter(
        "size(spans) > 0"
    )
    return apply_removals(
        docs, contaminated.selectExpr("key", "false as spare_one").distinct()
    )


def _winnow_fingerprints(
    words: Words,
    lengths: Sequence[int],
    gram: int,
    predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> pa.Array:
    """Fingerprint each text for the given window ``lengths``, filtering by ``predicate(length, rows, fingerprints)``.

    Each fingerprint includes its context (the words of all windows containing its k-gram) and the context's start index.
    """
    hashes = words.hashes()
    row_indices = offsets_to_row_indices(words.offsets)
    batches, batch_rows = [], []
    for length in lengths:
        gram_size = min(gram, length)
        gram_hashes = hash_ngrams(hashes, gram_size)
        positions = _find_window_minima(gram_hashes, row_indices, length, gram_size)
        fingerprints = mix64(gram_hashes[positions] + np.uint64(length)).view(np.int64)
        mask = predicate(length, row_indices[positions], fingerprints)
        positions, rows = positions[mask], row_indices[positions[mask]]
        starts = np.maximum(positions + gram_size - length, words.offsets[rows])
        widths = np.minimum(positions + length, words.offsets[rows + 1]) - starts
        fields = {
            "fingerprint": fingerprints[mask],
            "length": np.full(len(positions), length, np.int32),
            "start": starts - words.offsets[rows],
            "context": to_list_array(
                words.spell(concat_ranges(starts, widths)), lengths_to_offsets(widths)
            ),
        }
        batches.append(pa.record_batch(fields).to_struct_array())
        batch_rows.append(rows)
    all_rows = np.concatenate(batch_rows)
    sorted_by_row = pa.concat_arrays(batches).take(np.argsort(all_rows, kind="stable"))
    offsets = lengths_to_offsets(np.bincount(all_rows, minlength=len(words.counts)))
    return pa.record_batch(
        {"n_words": words.counts, "marks": to_list_array(sorted_by_row, offsets)}
    ).to_struct_array()


def _find_window_minima(
    gram_hashes: np.ndarray, row_indices: np.ndarray, length: int, gram_size: int
) -> np.ndarray:
    """Return the positions of the rightmost minimum-hash k-gram of every ``length``-word window within a text."""
    n_windows = max(len(row_indices) - length + 1, 0)
    min_hashes = gram_hashes[:n_windows]
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, length - gram_size + 1):
        shifted_hashes = gram_hashes[offset : offset + n_windows]
        min_offsets = np.maximum(
            min_offsets, (shifted_hashes <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, shifted_hashes)
    valid_starts = np.flatnonzero(row_indices[:n_windows] == row_indices[length - 1 :])
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[valid_starts + min_offsets[valid_starts]] = True
    return np.flatnonzero(is_selected)


def _expand_to_windows(fingerprints: DataFrame, id_column: str) -> DataFrame:
    """Explode each fingerprint into its windows, with their ``passage`` text and ``first`` and ``last`` word indices."""
    shifted = fingerprints.selectExpr(
        "*", "explode(sequence(0, size(context) - length)) as shift"
    )
    return shifted.selectExpr(
        id_column,
        "array_join(slice(context, shift + 1, length), ' ') as passage",
        "start + shift as first",
        "start + shift + length - 1 as last",
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Collect each row's item ids and merge its matching windows into spans. Each group covers only one document."""
    aggregated = matches.groupBy("row_id").agg(
        expr(
            "sort_array(array_distinct(flatten(collect_set(sequence(first, last))))) as hit"
        ),
        expr("sort_array(array_distinct(flatten(collect_set(item_ids)))) as item_ids"),
    )
    return aggregated.selectExpr(
        "row_id",
        "item_ids",
        "filter(hit, (word, i) -> not get(hit, i - 1) <=> word - 1) as first",
        "filter(hit, (word, i) -> not get(hit, i + 1) <=> word + 1) as last",
    ).select("row_id", "item_ids", arrays_zip("first", "last").alias("spans"))
