from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random
from zlib import crc32

from quotelake.llm.queries import SHARDS, document_shards
from quotelake.llm.sharding import assign_shards, write_shards
from tests.comparing import collect_rows
from tests.llm.corpus import make_df_with_conflicting_columns, read_rows_by_id

RECORD_SCHEMA = "id bigint, family string, bytes bigint"


def run_sharding(spark, rows, num_shards, **options):
    return assign_shards(
        make_df_with_conflicting_columns(spark, RECORD_SCHEMA, rows),
        num_shards,
        group="family",
        size="bytes",
        **options,
    )


def validate_and_get_shard_sizes(
    rows, get_group=lambda row: row.family, get_size=lambda row: max(row.bytes or 0, 0)
) -> Counter:
    """Return shard sizes, asserting that slots have no gaps and each group is contiguous within a single shard."""
    shard_sizes = Counter()
    next_slots = Counter()
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for row in sorted_rows:
        assert row.slot == next_slots[row.shard]
        next_slots[row.shard] += 1
        shard_sizes[row.shard] += get_size(row)
    assert len(
        list(groupby(sorted_rows, lambda row: (row.shard, get_group(row))))
    ) == len(set(map(get_group, rows)))
    return shard_sizes


def test_shard_assignment_matches_sequential_greedy_algorithm(spark):
    rng = Random(0)
    rows = [
        (n, f"g{rng.randrange(200)}", int(2 ** rng.uniform(0, 20))) for n in range(500)
    ]
    rows += [(n, f"tie{n}", 7) for n in range(500, 520)]
    group_sizes = Counter()
    shard_sizes = [0] * 5
    expected = {}
    for _, group, size in rows:
        group_sizes[group] += size
    for group in sorted(group_sizes, key=lambda group: (-group_sizes[group], group)):
        expected[group] = shard_sizes.index(min(shard_sizes))
        shard_sizes[expected[group]] += group_sizes[group]
    actual = run_sharding(spark, rows, 5).collect()
    assert {
        row.family: row.shard for row in actual
    } == expected and validate_and_get_shard_sizes(actual) == dict(
        enumerate(shard_sizes)
    )


def test_multi_slice_sharding_is_balanced_and_order_independent_with_skewed_group(
    uncoalesced_spark,
):
    rng = Random(1)
    rows = [
        (n, "hot" if n % 3 == 0 else f"g{n}", rng.randint(8, 2000)) for n in range(6000)
    ]
    actual = run_sharding(
        uncoalesced_spark, rows, 8, slice_groups_per_shard=50
    ).collect()
    *other_sizes, hot_shard_size = sorted(validate_and_get_shard_sizes(actual).values())
    assert hot_shard_size == sum(size for _, group, size in rows if group == "hot")
    assert len(other_sizes) == 7 and max(other_sizes) < 1.002 * min(other_sizes)
    assert collect_rows(
        run_sharding(uncoalesced_spark, rows[::-1], 8, slice_groups_per_shard=50)
    ) == Counter(map(tuple, actual))


def test_edge_case_rows_preserve_columns_and_round_trip_through_parquet(
    spark, tmp_path
):
    rows = [
        (1, None, 5),
        (2, None, None),
        (None, "a", -3),
        (3, "b", 4),
        (3, "b", 4),
        (4, "", 0),
        (5, "c", 2**40),
    ]
    df = make_df_with_conflicting_columns(spark, RECORD_SCHEMA, rows)
    sharded_df = assign_shards(
        df.selectExpr("*", "'old' as shard"), 24, group="family", size="bytes"
    )
    assert sharded_df.columns == [*df.columns, "shard", "slot"] and collect_rows(
        sharded_df, *df.columns
    ) == collect_rows(df)
    assert sorted(
        filter(None, validate_and_get_shard_sizes(sharded_df.collect()).values())
    ) == [5, 8, 2**40]
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == collect_rows(sharded_df)
    assert run_sharding(spark, [], 3).collect() == []


def test_sample_documents_are_balanced_across_all_shards(spark, data_dir):
    texts = {
        doc_id: doc["text"].encode()
        for doc_id, doc in read_rows_by_id(data_dir, "documents").items()
    }
    rows = document_shards(spark, data_dir).collect()
    expected = [
        (n, len(text) + 8, crc32(text), "bytes") for n, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in rows) == expected
    shard_sizes = validate_and_get_shard_sizes(
        rows, lambda row: texts[row.doc_id], lambda row: row.size
    )
    assert sorted(shard_sizes) == list(range(SHARDS)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())
