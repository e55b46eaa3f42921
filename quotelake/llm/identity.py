"""Identify documents and filter them by key in tables whose ids may be null or duplicated.

The keys usually cover a small fraction of the corpus. A bit filter keeps the other texts out of the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

from quotelake.llm.bit_filter import BitFilter
from quotelake.operators.latest import first_per_key
from quotelake.operators.relational import union_all
from quotelake.sources.scratch import materialize


def document_key() -> Column:
    """Build a composite ``key`` from ``doc_id`` and a hash of ``text``. It is non-null and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    ).alias("key")


def might_contain_key(keys: DataFrame) -> Column:
    """Test whether ``key`` is in the materialized ``keys``, with rare false positives and no false negatives."""
    return BitFilter(keys.select(xxhash64("key"))).admits(xxhash64("key"))


def apply_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``key`` is in ``removals``, preserving all columns.

    Keys in ``removals`` must be unique. If ``spare_one`` is true, one row is kept for that key, chosen independently
    of row order; otherwise all of its rows are dropped.
    """
    removals = materialize(removals.select("key", "spare_one"))
    keyed = docs.select(document_key(), struct("*").alias("row"))
    is_candidate = might_contain_key(removals)
    # The remaining candidates are either rows to deduplicate or false positives from the bit filter.
    remaining = materialize(
        keyed.filter(is_candidate)
        .join(removals, "key", "left")
        .filter("spare_one is not false")
    )
    deduplicated = first_per_key(
        remaining.filter("spare_one"), ["key"], [xxhash64(col("row").cast("string"))]
    )
    parts = (
        keyed.filter(~is_candidate),
        remaining.filter("spare_one is null"),
        deduplicated,
    )
    return union_all(part.select("row") for part in parts).select("row.*")
