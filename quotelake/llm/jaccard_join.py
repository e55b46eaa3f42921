"""Exact Jaccard similarity self-join over the word shingles of documents, using T-occurrence search.

A document with n shingles shares at least T = ceil(similarity * n) with any match. Each step relies on this bound:

1. Deduplicate identical sets and prune those with more than n - T shingles found in no other set. This eliminates most
   of the corpus, and only the remaining texts are shuffled.
2. Apply prefix filtering: each set skips its T - 1 longest inverted lists, which hold the boilerplate. Two matching
   sets both retain their rarest shared shingle, so both are assigned to the block keyed by that list's leader (its
   smallest set id). Near-duplicates share most leaders, so a set is replicated to a few blocks, not once per list.
3. Split blocks into tiles of bounded size, and use DivideSkip to find and count the links (matching pairs) in each.
   A tile emits one row per set rather than one per pair.

Searching a large cluster of near-duplicates exhaustively would take quadratic time. Sets close to the cluster's centre
provably form a clique, so their links are counted without a search. When only connected components are needed, a large
block is instead compared with a pivot (its most typical set), and sets connected that way are not compared again.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    inline,
    least,
    max_by,
    mode,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from quotelake.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from quotelake.llm.cliques import find_cliques
from quotelake.llm.divide_skip import InvertedIndex
from quotelake.llm.identity import document_key, might_contain_key, apply_removals
from quotelake.llm.texts import NON_SPACE, Words, hash_ngrams, make_text_udf
from quotelake.operators.components import connected_components, with_component
from quotelake.operators.relational import join_null_safe, with_group_totals
from quotelake.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
    count_links: bool = True,
    tile_shingles: int = 1 << 17,
) -> DataFrame:
    """Link documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Return one row per input row, with these columns:

    - ``doc_id`` and ``key``: see :func:`document_key`.
    - ``n_shingles``: the size of its shingle set; see :func:`shingle_set`.
    - ``n_links``: the number of other rows it matches. Omitted if ``count_links`` is false.
    - ``component_id``: the smallest id in its connected component, including its own.
    - ``is_first``: true for the component's representative document and for duplicates of that row.

    Null and empty texts match nothing. Duplicate rows match each other. Matching uses only the text, so sharing an id
    does not link rows, and ``component_id`` is null only if every id in the component is null. Texts are never
    truncated, other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and a shingle must have a word"
        )
    texts = docs.select(document_key(), "text")
    shingles = shingle_set("text", shingle_words)

    def search_blocks(
        blocks: DataFrame, passive_expr: str, clique_expr: str = "bigint(null)"
    ) -> DataFrame:
        flagged = blocks.withColumns(
            {"is_passive": expr(passive_expr), "clique": expr(clique_expr)}
        )
        return materialize(
            _links(shingled, _assign_tiles(flagged, tile_shingles), min_percent)
        )

    with _shuffle_cleanup_enabled(docs.sparkSession):
        rows = materialize(_compute_set_digests(texts, shingles))
        sets = materialize(_deduplicate_sets(rows))
        candidates = materialize(
            _filter_candidate_sets(
                sets,
                rows,
                _count_inverted_lists(texts, shingles, min_percent),
                min_percent,
            )
        )
        shingled = materialize(_with_shingles(candidates, texts, shingles))
        members = materialize(_assign_blocks(shingled, min_percent))
        if count_links:
            links = _find_all_links(
                members,
                find_cliques(shingled, members, min_percent, tile_shingles),
                search_blocks,
            )
        else:
            links = _find_spanning_links(members, search_blocks, tile_shingles)

    link_counts = sets.join(
        links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
    )
    matched = link_counts.filter("links > 0 or copies > 1")
    labelled = materialize(
        with_component(matched, "set_id", links.select("set_id", "root"), "component")
    )
    components = with_group_totals(
        labelled, ["component"], F.min("key").alias("component_key")
    )
    representative_key = coalesce("component_key", "key")
    return rows.join(components.drop("key", "n_shingles"), "digest", "left").select(
        "key.doc_id",
        "key",
        "n_shingles",
        *(
            [expr("coalesce(links, 0) + coalesce(copies - 1, 0) as n_links")]
            if count_links
            else []
        ),
        representative_key["doc_id"].alias("component_id"),
        (representative_key == col("key")).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, preserving all columns."""
    joined = jaccard_join(docs, count_links=False, **options)
    key_counts = joined.groupBy("key", col("is_first").alias("spare_one")).count()
    return apply_removals(docs, key_counts.filter("count > 1 or not spare_one"))


def shingle_set(text: Column | str, size: int) -> Column:
    """Return the distinct hashes of all shingles of ``size`` words, with ASCII letters lower-cased.

    A shorter text yields a single shingle of all its words. A text that is null or has no words yields none.
    """

    def shingle_batch(texts: list[bytes]) -> pa.Array:
        words = Words(texts, NON_SPACE)
        hashes = words.hashes()
        offsets = words.offsets.tolist()
        ngrams, sets = hash_ngrams(hashes, size), []
        for start, end in zip(offsets, offsets[1:]):
            if end - start >= size:
                sorted_ngrams = np.sort(ngrams[start : end - size + 1])
                sets.append(
                    sorted_ngrams[
                        np.concatenate(
                            [[True], sorted_ngrams[1:] != sorted_ngrams[:-1]]
                        )
                    ]
                )
            else:
                sets.append(hash_ngrams(hashes[start:end], max(end - start, 1)))
        return to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets([len(s) for s in sets]),
        )

    return make_text_udf(shingle_batch, "array<bigint>")(text)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files once a result is materialized, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _min_overlap(min_percent: int) -> Column:
    return expr(f"(n_shingles * {min_percent} + 99) div 100")


def _compute_set_digests(texts: DataFrame, shingles: Column) -> DataFrame:
    """Return each row's ``key`` with the size and 128-bit ``digest`` of its shingle set."""
    shingled = texts.select("key", shingles.alias("shingles")).selectExpr(
        "*", "bigint(size(shingles)) as n_shingles"
    )
    digest = struct(
        xxhash64("shingles").alias("high"),
        xxhash64("n_shingles", "shingles").alias("low"),
    )
    return shingled.select("key", "n_shingles", digest.alias("digest"))


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its smallest ``key``. ``set_id`` is stable only once materialized."""
    grouped = rows.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    distinct_sets = grouped.agg(F.min("key").alias("key"), count("*").alias("copies"))
    return distinct_sets.withColumn("set_id", monotonically_increasing_id())


def _count_inverted_lists(
    texts: DataFrame, shingles: Column, min_percent: int
) -> DataFrame:
    """Count inverted lists (``n_lists``) by their smallest ``doc_id`` and their ``length``.

    Only a fixed hash range is sampled, 1.5 times the fraction of a set's shingles that a match may lack. Undercounting
    is safe: the set just remains a candidate for the search, so no link is lost.
    """
    sample_rate = min(1.0, 1.5 * (100 - min_percent) / 100)
    postings = texts.select("key.doc_id", explode_outer(shingles).alias("shingle"))
    lists = postings.filter(
        col("shingle") < min(int(sample_rate * 2**64) - 2**63, 2**63 - 1)
    ).groupBy("shingle")
    list_stats = lists.agg(F.min("doc_id").alias("doc_id"), count("*").alias("length"))
    return list_stats.groupBy("doc_id", "length").agg(count("*").alias("n_lists"))


def _filter_candidate_sets(
    sets: DataFrame, rows: DataFrame, list_counts: DataFrame, min_percent: int
) -> DataFrame:
    """Keep the sets that may share T shingles with another set.

    An inverted list is exclusive to a set if it contains the set's first row and is no longer than its ``copies``.
    This check requires a unique ``doc_id``, so sets with null or duplicated ids are always kept.
    """
    unique_ids = rows.groupBy("key.doc_id").count().filter("count = 1").select("doc_id")
    exclusive_counts = list_counts.join(unique_ids, "doc_id").withColumnRenamed(
        "length", "copies"
    )
    joined = sets.select("*", "key.doc_id").join(
        exclusive_counts, ["doc_id", "copies"], "left"
    )
    is_candidate = expr("n_shingles - coalesce(n_lists, 0)") >= _min_overlap(
        min_percent
    )
    return joined.filter(is_candidate).select("key", "set_id", "n_shingles", "copies")


def _with_shingles(sets: DataFrame, texts: DataFrame, shingles: Column) -> DataFrame:
    """Add ``shingles`` to the materialized ``sets``, computed from each set's first row."""
    candidate_texts = texts.filter(might_contain_key(sets)).dropDuplicates(["key"])
    return candidate_texts.join(sets, "key").select(
        "set_id", "n_shingles", "copies", shingles.alias("shingles")
    )


def _assign_blocks(sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign each set to the blocks keyed by the leaders of its inverted lists, skipping the T - 1 longest lists.

    ``typicality`` is the mean length of its lists, which is highest for the original of a group of near-duplicates.
    ``family`` is the most frequent leader among its lists, which near-duplicates tend to share.
    """
    postings = sets.select("set_id", "n_shingles", explode("shingles").alias("shingle"))
    list_stats = postings.groupBy("shingle").agg(
        count("*").alias("length"), F.min("set_id").alias("leader")
    )
    longest_first = Window.partitionBy("set_id").orderBy(desc("length"), desc("leader"))
    return (
        join_null_safe(postings, list_stats.filter("length > 1"), ["shingle"])
        .groupBy("set_id", "n_shingles", "length", "leader")
        .count()
        .withColumn("lists_so_far", F.sum("count").over(longest_first))
        .withColumn(
            "typicality",
            expr("sum(length * count) over (partition by set_id) / n_shingles"),
        )
        .withColumn("lists_led", expr("sum(count) over (partition by set_id, leader)"))
        .withColumn(
            "family",
            expr(
                "max_by(leader, struct(lists_led, leader)) over (partition by set_id)"
            ),
        )
        .filter(col("lists_so_far") >= _min_overlap(min_percent))
        .select("set_id", "n_shingles", "typicality", "family", "leader")
        .distinct()
    )


def _find_all_links(
    members: DataFrame, cliques: DataFrame, search_blocks: Callable[..., DataFrame]
) -> DataFrame:
    """Count every link once, deriving intra-clique links from the clique size and searching for the rest."""
    labelled = materialize(
        members.join(cliques.select("set_id", "clique"), "set_id", "left")
    )
    blocks = with_group_totals(
        labelled, ["leader"], mode("clique", deterministic=True).alias("main_clique")
    )
    clique_stats = with_group_totals(
        cliques,
        ["clique"],
        F.min("set_id").alias("root"),
        F.sum("copies").alias("rows"),
    )
    clique_links = materialize(
        clique_stats.selectExpr("set_id", "root", "rows - copies as links").filter(
            "links > 0"
        )
    )
    return clique_links.union(
        search_blocks(materialize(blocks), "(clique = main_clique) is true", "clique")
    )


def _find_spanning_links(
    members: DataFrame, search_blocks: Callable[..., DataFrame], tile_shingles: int
) -> DataFrame:
    """Find enough links to determine the connected components, skipping only pairs that are already connected."""
    pivot = max_by("set_id", struct("typicality", "set_id")).alias("pivot")
    blocks = materialize(
        with_group_totals(
            members, ["leader"], F.sum("n_shingles").alias("total"), pivot
        )
    )
    pivot_links = search_blocks(
        blocks.filter(col("total") > tile_shingles), "set_id != pivot"
    )
    labels = connected_components(pivot_links.select("set_id", "root"))
    for id_col in ("set_id", "pivot"):
        blocks = blocks.join(labels.toDF(id_col, f"{id_col}_label"), id_col, "left")
    return pivot_links.union(
        search_blocks(materialize(blocks), "(set_id_label = pivot_label) is true")
    )


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each set's ``leaders`` and ``tiles``. A tile pairs two partitions of a block, at most one of them passive.

    A set's ``clique`` is encoded as a leader that sorts before all others, so every tile skips intra-clique pairs.
    """

    def n_parts(condition: str) -> str:
        return f"least(ceil(sum(if({condition}, n_shingles, 0)) / {tile_shingles}), count_if({condition}))"

    aggs = (
        "count(*) as members",
        f"{n_parts('not is_passive')} as active",
        f"{n_parts('is_passive')} as passive",
    )
    part = "if(is_passive, active + pmod(xxhash64(set_id), passive), pmod(xxhash64(set_id), active))"
    other_parts = "sequence(0, active + if(is_passive, 0, passive) - 1)"
    tiles = f"transform({other_parts}, other -> named_struct('leader', leader, 'part', {part}, 'other', other))"
    leaders = expr("concat(collect_set(-1 - clique), collect_list(leader)) as leaders")
    return (
        with_group_totals(members, ["leader"], *map(expr, aggs))
        .filter("members > 1 and active > 0")
        .groupBy("set_id")
        .agg(leaders, flatten(collect_list(expr(tiles))).alias("tiles"))
    )


def _links(sets: DataFrame, routes: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per tile and matched set, with its tile-local component ``root`` and its count of linked rows."""
    tiled = sets.join(routes, "set_id").select(
        "set_id", "copies", "shingles", "leaders", inline("tiles")
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _summarise_tile(tile.sort_by("part"), min_percent)

    return (
        tiled.withColumns(
            {"low": least("part", "other"), "high": greatest("part", "other")}
        )
        .withColumn("leaders", expr("filter(leaders, earlier -> earlier < leader)"))
        .groupBy("leader", "low", "high")
        .applyInArrow(search_tile, "set_id bigint, root bigint, links bigint")
    )


def _summarise_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    set_ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = set_ids.copy()
    link_counts = np.zeros(len(set_ids), np.int64)
    for query, matches in _find_matches_in_tile(tile, min_percent):
        link_counts[query] += copies[matches].sum()
        link_counts[matches] += copies[query]
        roots_to_merge = np.unique(roots[np.append(matches, query)])
        if len(roots_to_merge) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"set_id": set_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _find_matches_in_tile(
    tile: pa.Table, min_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Match each set in the tile's low partition against later rows in its high partition, which may be the same one.

    A pair that occurs in several blocks is compared only in the first, so sets that share an earlier leader are
    skipped here.
    """
    parts = tile["part"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    if parts[0] != low or parts[-1] != high:
        return
    shingles, offsets = from_list_array(tile["shingles"])
    leaders, leader_offsets = from_list_array(tile["leaders"])
    sizes = np.diff(offsets)
    leader_rows = offsets_to_row_indices(leader_offsets)
    high_start = np.searchsorted(parts, high)
    index = InvertedIndex(shingles[offsets[high_start] :], offsets[high_start:])
    for query in np.flatnonzero(parts == low):
        query_size = sizes[query]
        eligible = 100 * np.minimum(sizes, query_size) >= min_percent * np.maximum(
            sizes, query_size
        )
        eligible[: max(query + 1, high_start)] = False
        eligible[
            leader_rows[
                np.isin(
                    leaders, leaders[leader_offsets[query] : leader_offsets[query + 1]]
                )
            ]
        ] = False
        if eligible.any():
            min_overlaps = -(-min_percent * (sizes + query_size) // (100 + min_percent))
            query_shingles = shingles[offsets[query] : offsets[query + 1]]
            hits, overlaps = index.search(
                query_shingles, int(min_overlaps[eligible].min()), eligible[high_start:]
            )
            yield query, high_start + hits[overlaps >= min_overlaps[high_start + hits]]
