"""Find cliques of near-duplicates without pairwise comparisons.

The centre of a family of sets is the c shingles that occur in a majority of them. Two sets containing a and b of these
share at least a + b - c shingles, and sets of m and n shingles reach Jaccard similarity s if they share at least
s / (1 + s) * (m + n). So all sets with a - c / 2 >= s / (1 + s) * m are pairwise similar, and each can be tested
independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    explode,
    least,
    pmod,
    xxhash64,
)

from quotelake.operators.relational import with_group_totals
from quotelake.sources.scratch import materialize


def find_cliques(
    sets: DataFrame, families: DataFrame, min_percent: int, part_shingles: int
) -> DataFrame:
    """Return a materialized DataFrame of ``set_id``, ``copies`` and ``clique``.

    Any two sets in a clique have a Jaccard similarity of at least ``min_percent`` percent.

    ``sets`` has ``set_id``, ``copies`` and the distinct ``shingles``. ``families`` maps each ``set_id`` to its
    ``n_shingles`` and one ``family``; a poor assignment only makes the cliques smaller. Each family is processed in
    partitions of about ``part_shingles`` shingles, and families that fit in a single partition produce no clique.
    """
    members = materialize(families.select("set_id", "n_shingles", "family").distinct())
    n_parts = least(ceil(F.sum("n_shingles") / part_shingles), count("*")).alias(
        "parts"
    )
    large_families = with_group_totals(
        members, ["family"], count("*").alias("relatives"), n_parts
    ).filter("parts > 1")
    candidates = materialize(
        large_families.join(sets.select("set_id", "copies", "shingles"), "set_id")
    )
    centres = (
        candidates.select(
            "family", "relatives", "parts", explode("shingles").alias("shingle")
        )
        .groupBy("family", "relatives", "parts", "shingle")
        .count()
        .filter("2 * count > relatives")
        # The collected list is bounded: a centre is less than twice the family's mean set size.
        .groupBy("family", "parts")
        .agg(collect_list("shingle").alias("centre"))
        .selectExpr("family", "centre", "explode(sequence(0, parts - 1)) as part")
    )
    overlap_margin_sql = "2L * size(array_intersect(shingles, centre)) - size(centre)"
    return materialize(
        candidates.withColumn("part", pmod(xxhash64("set_id"), "parts"))
        .join(centres, ["family", "part"])
        .filter(
            f"{100 + min_percent} * ({overlap_margin_sql}) >= {2 * min_percent} * n_shingles"
        )
        .selectExpr("set_id", "copies", "family as clique")
    )
