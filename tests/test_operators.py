"""Test the relational operators against brute-force implementations on random data with one hot key."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import col, desc, xxhash64

from quotelake.operators.changes import apply_changes, compute_changes, compare_rows
from quotelake.operators.components import connected_components
from quotelake.operators.history import build_scd2_history, number_versions
from quotelake.operators.hot_keys import find_hot_keys
from quotelake.operators.intervals import with_island_start
from quotelake.operators.key_filter import MAX_FILTER_BYTES, split_by_keys
from quotelake.operators.latest import latest_per_key
from quotelake.operators.ordered import with_previous, with_running_total
from quotelake.operators.point_in_time import EPOCH, point_in_time_join
from quotelake.operators.profile import profile_columns
from quotelake.operators.relational import shuffle_with_narrow_decimals
from tests.builders import make_df
from tests.comparing import collect_rows

SNAPSHOT_SCHEMA = "key string, at timestamp_ntz, value string"
START = datetime(2024, 3, 9)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_random_snapshots(seed: int, count: int = 1500) -> list[tuple]:
    """Generate snapshots with dense and sparse hours, long runs of equal values, timestamp ties and nulls."""
    rng = Random(seed)
    keys = ["hot"] * 12 + ["warm"] * 3 + ["cold", None]
    values = ["A"] * 8 + ["B", "a", None]

    def random_timestamp() -> datetime | None:
        return at(rng.randrange(1200) / 12) if rng.random() < 0.98 else None

    return [
        (rng.choice(keys), random_timestamp(), rng.choice(values)) for _ in range(count)
    ]


def build_timelines(snapshots) -> dict[str, list[tuple]]:
    grouped_values = defaultdict(lambda: defaultdict(list))
    for key, ts, value in snapshots:
        if key and ts:
            grouped_values[key][ts].append(value)
    return {
        key: [
            (ts, max(values, key=lambda value: value or ""))
            for ts, values in sorted(values_by_ts.items())
        ]
        for key, values_by_ts in grouped_values.items()
    }


def expected_scd2_versions(snapshots) -> list[tuple]:
    rows = []
    for key, timeline in build_timelines(snapshots).items():
        starts = [
            next(run) for _, run in groupby(timeline, key=lambda snapshot: snapshot[1])
        ]
        ends = [ts for ts, _ in starts[1:]] + [None]
        rows += [
            (key, value, ts, end, end is None) for (ts, value), end in zip(starts, ends)
        ]
    return rows


def test_latest_per_key_keeps_whole_rows_and_is_idempotent(spark):
    rows = [("a", at(1), "old"), ("a", at(2), None), ("b", None, "x"), ("b", None, "y")]
    rows += [(None, at(1), "p"), (None, None, "q")]
    latest_df = latest_per_key(
        make_df(spark, SNAPSHOT_SCHEMA, rows * 2), ["key"], "at", ["value"]
    )
    assert collect_rows(latest_df) == Counter(
        [("a", at(2), None), ("b", None, "y"), (None, at(1), "p")]
    )
    assert collect_rows(latest_per_key(latest_df, ["key"], "at")) == collect_rows(
        latest_df
    )


def test_reverting_to_earlier_value_starts_new_version(spark):
    snapshots = [
        ("x", at(24 * day), value)
        for day, value in enumerate(["A", "A", "B", "A", None, None])
    ]
    history_df = build_scd2_history(
        make_df(spark, SNAPSHOT_SCHEMA, snapshots * 2), ["key"], "at", ["value"]
    )
    assert collect_rows(history_df, "value", "valid_from", "valid_to") == Counter(
        [
            ("A", at(0), at(48)),
            ("B", at(48), at(72)),
            ("A", at(72), at(96)),
            (None, at(96), None),
        ]
    )


@pytest.mark.parametrize(("seed", "count"), [(1, 60), (2, 400), (3, 1500), (4, 6000)])
def test_scd2_history_matches_brute_force(spark, seed, count):
    snapshots = make_random_snapshots(seed, count)
    history_df = build_scd2_history(
        make_df(spark, SNAPSHOT_SCHEMA, snapshots), ["key"], "at", ["value"]
    )
    assert collect_rows(history_df) == Counter(expected_scd2_versions(snapshots))


def test_previous_rows_and_version_numbers_match_brute_force(spark):
    expected_previous = []
    expected_versions = []
    snapshots = []
    for key, timeline in build_timelines(make_random_snapshots(5)).items():
        lagged = [None, *timeline[:-1]]
        flags = [
            int(value != (prev[1] if prev else None))
            for (_, value), prev in zip(timeline, lagged)
        ]
        snapshots += [(key, *snapshot) for snapshot in timeline]
        expected_previous += [
            (key, *snapshot, prev) for snapshot, prev in zip(timeline, lagged)
        ]
        expected_versions += [
            (key, *snapshot, *numbers)
            for snapshot, *numbers in zip(timeline, flags, accumulate(flags))
        ]
    df = make_df(spark, SNAPSHOT_SCHEMA, snapshots)
    assert collect_rows(with_previous(df, ["key"], "at", ["at", "value"])) == Counter(
        expected_previous
    )
    assert collect_rows(number_versions(df, ["key"], "at", ["value"])) == Counter(
        expected_versions
    )


def test_running_total_accumulates_across_partitions(uncoalesced_spark):
    rows = [
        (group, n, n % 7)
        for group, size in {"hot": 3000, "cold": 5, None: 400}.items()
        for n in range(size)
    ]
    amounts_df = make_df(
        uncoalesced_spark,
        "group string, n int, amount int",
        Random(1).sample(rows, len(rows)),
    )
    expected = []
    for _, group_rows in groupby(reversed(rows), key=lambda row: row[0]):
        group_rows = list(group_rows)
        totals = list(accumulate(amount for _, _, amount in group_rows))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(group_rows, totals)
        ]
    assert collect_rows(
        with_running_total(amounts_df, ["group"], [desc("n")], col("amount"))
    ) == Counter(expected)


def test_find_hot_keys_returns_split_count_per_hot_key(spark):
    keys_df = make_df(
        spark, "key string", [("hot",)] * 25 + [(None,)] * 11 + [("cold",)] * 10
    )
    assert dict(find_hot_keys(keys_df, ["key"], rows_per_task=10).collect()) == {
        "hot": 3,
        None: 2,
    }


@pytest.mark.parametrize("extend_to", [EPOCH, date(2024, 3, 11), None])
@pytest.mark.parametrize("rows_per_task", [7, 10_000])
def test_point_in_time_join_matches_brute_force(spark, extend_to, rows_per_task):
    history = [row[:4] for row in expected_scd2_versions(make_random_snapshots(6, 200))]
    history += [
        ("gappy", "G", at(0), at(24)),
        ("gappy", "H", at(72), at(96)),
        (None, "N", at(0), None),
    ]
    days = [None, date(1969, 12, 31), EPOCH, *(at(24 * n).date() for n in range(-1, 7))]
    facts = [
        (key, day)
        for key in ["hot"] * 6 + ["warm", "cold", "gappy", "unknown", None]
        for day in days
    ]

    def lookup_version(key, day):
        if key is None or day is None or (extend_to and day < extend_to):
            return None, None, None
        versions = [version[1:] for version in history if version[0] == key]
        for value, start, end in versions:
            if (start.date() <= day or (extend_to and start == versions[0][1])) and (
                end is None or day < end.date()
            ):
                return value, start, end
        return None, None, None

    joined_df = point_in_time_join(
        make_df(spark, "key string, day date", facts),
        make_df(
            spark,
            "key string, value string, since timestamp_ntz, until timestamp_ntz",
            history,
        ),
        *(["key"], "day", "since", "until"),
        extend_to=extend_to,
        rows_per_task=rows_per_task,
    )
    assert collect_rows(joined_df) == Counter(
        (*fact, *lookup_version(*fact)) for fact in facts
    )


@pytest.mark.parametrize("extend_to", [EPOCH, date(2024, 4, 1), None])
def test_point_in_time_join_by_quarter_and_bucket_matches_unbucketed(spark, extend_to):
    boundaries = [
        datetime(2024, 2, 1),
        datetime(2024, 3, 31, 9),
        datetime(2024, 4, 1, 8),
        datetime(2024, 4, 1, 9),
    ]
    versions = [
        ("busy", *interval) for interval in zip(boundaries, [*boundaries[1:], None])
    ] + [(None, boundaries[0], None)]
    versions += [
        ("gappy", datetime(1960, 1, 1), datetime(2024, 4, 2)),
        ("gappy", datetime(2024, 10, 1), None),
    ]
    history_df = make_df(
        spark, "key string, valid_from timestamp_ntz, valid_to timestamp_ntz", versions
    )
    days = [
        None,
        date(1969, 12, 31),
        *(date(2023, 12, 30) + timedelta(days=n) for n in range(400)),
    ]
    facts_df = make_df(
        spark,
        "key string, day date",
        [(key, day) for key in ("busy", "gappy", "new", None) for day in days],
    )
    unbucketed_df, bucketed_df = (
        point_in_time_join(
            facts_df,
            history_df,
            ["key"],
            "day",
            extend_to=extend_to,
            one_fact_per_day=True,
            bucket=bucket,
        )
        for bucket in (None, xxhash64("key") % 2)
    )
    assert collect_rows(bucketed_df) == collect_rows(unbucketed_df)


@pytest.mark.parametrize(
    ("max_bytes", "most_candidates"), [(MAX_FILTER_BYTES, 2_000), (512, 5_000)]
)
def test_key_filter_preserves_all_rows_and_has_no_false_negatives(
    spark, max_bytes, most_candidates
):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 0) as number", "if(id % 3 = 0, null, 'x') as text", "id"
    )
    batch_df = df.filter("id % 20 = 0").selectExpr("text", "int(number) as number")
    candidates_df, unmatched_df = split_by_keys(
        df, batch_df, ["text", "number"], max_bytes
    )
    assert collect_rows(candidates_df) + collect_rows(unmatched_df) == collect_rows(df)
    assert (
        unmatched_df.filter("id % 20 = 0").isEmpty()
        and candidates_df.count() < most_candidates
    )


def test_applying_computed_changes_reproduces_target_state(spark):
    schema = "value string, key string"
    before_df = make_df(
        spark, schema, [("1", "same"), (None, "null"), ("1", "gone"), ("1", None)]
    )
    after_df = make_df(
        spark, schema, [("1", "same"), (None, "null"), (None, "new"), (None, None)]
    )
    expected_actions = {
        "same": "unchanged",
        "null": "unchanged",
        "gone": "deleted",
        "new": "inserted",
        None: "updated",
    }
    assert (
        dict(
            compare_rows(before_df, after_df, ["key"]).select("key", "action").collect()
        )
        == expected_actions
    )
    assert collect_rows(
        apply_changes(before_df, compute_changes(before_df, after_df, ["key"]), ["key"])
    ) == collect_rows(after_df)


def test_compare_rows_by_series_matches_default_comparison(uncoalesced_spark):
    rng = Random(3)
    schema = "name string, price decimal(38,9), day int"
    keys = [(name, day) for name in ("a", "b", "", None) for day in (None, *range(40))]
    prices = [None, Decimal(1), Decimal("1.000000001")]
    snapshots = (
        [(name, rng.choice(prices), day) for name, day in rng.sample(keys, 120)]
        for _ in range(2)
    )
    before_df, after_df = (
        make_df(uncoalesced_spark, schema, rows) for rows in snapshots
    )
    default_df, by_series_df = (
        compare_rows(before_df, after_df, ["name", "day"], series)
        for series in ([], ["name"])
    )
    assert by_series_df.dtypes == default_df.dtypes and collect_rows(
        by_series_df
    ) == collect_rows(default_df)


def test_shuffle_with_narrow_decimals_is_lossless(spark):
    literals = [
        "0",
        "-12.3456",
        "0.00005",
        "-0.000000001",
        "99999999999999.99995",
        "1e14",
        "9" * 29 + "." + "9" * 9,
    ]
    amounts = [None, *map(Decimal, literals)]
    df = make_df(
        spark,
        "a decimal(38,9), n int, b decimal(38,9)",
        [(a, 1, b) for a in amounts for b in amounts],
    )
    shuffled_df = shuffle_with_narrow_decimals(
        df, lambda narrowed_df: narrowed_df.repartition(3)
    )
    assert shuffled_df.dtypes == df.dtypes and Counter(
        shuffled_df.collect()
    ) == Counter(df.collect())


def test_intervals_within_max_gap_share_an_island(spark):
    intervals = [(0, 10), (1, 2), (11, 11), (12.5, 13), (12.5, 12.5), (14, 15)]
    intervals_df = make_df(
        spark,
        "key int, a timestamp_ntz, b timestamp_ntz",
        [(1, at(a), at(b)) for a, b in intervals],
    )
    islands_df = with_island_start(intervals_df, ["key"], "a", "b", timedelta(hours=1))
    assert collect_rows(islands_df, "island_start") == {(at(0),): 3, (at(12.5),): 3}


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = [f"chain{n:03}" for n in Random(1).sample(range(150), 150)]
    edges = [*zip(chain, chain[1:]), *(("star999", f"star{n:03}") for n in range(200))]
    edges += [
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("y", "x"),
        ("alone", "alone"),
        (None, "alone"),
    ]
    expected = dict.fromkeys(chain, "chain000") | {
        f"star{n:03}": "star000" for n in [*range(200), 999]
    }
    expected = {node: label for node, label in expected.items() if node != label} | {
        "y": "x",
        "z": "x",
    }
    assert collect_rows(
        connected_components(make_df(spark, "p string, q string", edges))
    ) == Counter(expected.items())


def test_profile_columns_returns_exact_counts(spark):
    rows = [("a", 1, None), ("A", 1, None), ("", -2, None), (None, 1, None)]
    df = make_df(spark, "text string, number int, other int", rows)
    assert collect_rows(profile_columns(df)) == Counter(
        [
            ("text", 4, 1, 3, None, None),
            ("number", 4, 0, 2, Decimal(-2), Decimal(1)),
            ("other", 4, 4, 0, None, None),
        ]
    )
