"""Prefilter a large table against a batch of keys with a Bloom filter, without shuffling the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64

MAX_FILTER_BYTES = 32 << 20

_WORDS_PER_BLOCK = 64
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


def split_by_keys(
    df: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_FILTER_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key in ``batch`` and rows that definitely do not.

    Matching is null-safe. The keys of ``batch``, which should be materialized, are broadcast as a Bloom filter of one
    byte per row, capped at ``max_bytes``. The first result includes some false positives, more once the cap is
    reached, so it must be followed by an exact join.
    """
    num_blocks = 1 + min(batch.count(), max_bytes - 1) // _BLOCK_BYTES
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    position_cols = {
        "_block": expr(f"shiftrightunsigned(_hash, 24) % {num_blocks}"),
        "_word": expr(f"int(shiftrightunsigned(_hash, 18) % {_WORDS_PER_BLOCK})"),
        "_bits": expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
                for offset in (0, 6, 12)
            )
        ),
    }
    dense_words_sql = f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), word -> coalesce(try_element_at(_words, word), 0L))"
    bloom_filter = (
        batch.select(key_hash.alias("_hash"))
        .withColumns(position_cols)
        .groupBy("_block", "_word")
        .agg(bit_or("_bits").alias("_bits"))
        .groupBy("_block")
        .agg(expr("map_from_entries(collect_list(struct(_word, _bits))) as _words"))
        .withColumn("_words", expr(dense_words_sql))
    )
    probed = (
        df.withColumn("_hash", key_hash)
        .withColumns(position_cols)
        .join(broadcast(bloom_filter), "_block", "left")
    )
    may_match = expr("(coalesce(_words[_word], 0L) & _bits) = _bits")
    return probed.filter(may_match).select(*df.columns), probed.filter(
        ~may_match
    ).select(*df.columns)
