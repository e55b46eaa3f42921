from __future__ import annotations

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

from quotelake.functions.casts import to_date, to_decimal, to_integer
from quotelake.functions.stamps import (
    format_compact_timestamp,
    compact_time,
    instant,
    pull_time,
    seconds_between,
    time_bucket,
)
from tests.builders import make_df

CONTROL_CHARACTER_STRINGS = ["\x007\x7f", "7\x00", "\x1f7", "\x017e0"]


def assert_conversions(spark, convert, valid_cases: dict, invalid_inputs=()):
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None])
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(input_df.select("text", convert("text")).collect()) == expected


def test_integer_parsing(spark):
    valid_cases = {
        "12": 12,
        " +7\t": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        "",
        "-",
        "None",
        "1.5",
        "1.0",
        "1.",
        "1e3",
        "1,000",
        "1 2",
        "0x10",
        "1_0",
        "12L",
        "١٢",
        str(2**63),
    ]
    assert_conversions(
        spark, to_integer, valid_cases, invalid_inputs + CONTROL_CHARACTER_STRINGS
    )


def test_decimal_parsing(spark):
    valid_cases = {
        " 12.3400 ": "12.34",
        "-.5": "-0.5",
        "+5.": "5",
        "1.5E+3": "1500",
        "1.0000000005": "1.000000001",
        "-1.0000000005": "-1.000000001",
        "1.00000000049999999999999999999999999999999999": "1",
        "5e-10": "0.000000001",
        "1e-999999999": "0",
        "0e99": "0",
        "9" * 29: "9" * 29,
    }
    overflow_inputs = ["1e29", "1e999999999", "9" * 30]
    invalid_inputs = [
        "",
        ".",
        "N/A",
        "NaN",
        "Infinity",
        "1,5",
        "1e",
        "e5",
        "1e5d",
        "1.5f",
        "١٢",
        *overflow_inputs,
    ]
    invalid_inputs += CONTROL_CHARACTER_STRINGS
    assert_conversions(
        spark,
        to_decimal,
        {text: Decimal(value) for text, value in valid_cases.items()},
        invalid_inputs,
    )


def test_date_parsing(spark):
    valid_cases = {"2024-02-29": date(2024, 2, 29), "1969-12-31": date(1969, 12, 31)}
    padded_inputs = [" 2024-07-01", "2024-07-01\n", "2024-07-01T"]
    invalid_inputs = [
        "2024-02-30",
        "2024-07",
        "2024-7-1",
        "2024/07/01",
        "0000-01-01",
        *padded_inputs,
    ]
    assert_conversions(spark, to_date, valid_cases, invalid_inputs)


def test_pull_timestamp_parsing(spark):
    valid_cases = {
        "20240310T023000Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-01": datetime(2024, 3, 1),
        "2024-03-01T01:02:03": datetime(2024, 3, 1, 1, 2, 3),
        "2024-03-01 01:02:03.5Z": datetime(2024, 3, 1, 1, 2, 3, 500000),
        "2024-03-01T01:02:03.000001+05:30": datetime(2024, 2, 29, 19, 32, 3, 1),
        "2024-03-01T23:30:00-00:45": datetime(2024, 3, 2, 0, 15),
    }
    invalid_inputs = [
        *(
            "",
            "2024",
            "2024-03",
            "1709251200",
            "unknown",
            " 20240301T000000Z",
            "20240301T000000Z\n",
            "20240301T0000",
        ),
        *(
            "20240230T000000Z",
            "20240301T240000Z",
            "20240301T235960Z",
            "20240301t000000z",
            "2024-02-30",
            "2024-03-01Z",
        ),
        *(
            "2024-03-01T01:02",
            "2024-03-01T01:02:03.1234567",
            "2024-03-01T01:02:03+0530",
            "2024-03-01T01:02:03+25:00",
        ),
    ]
    assert_conversions(spark, pull_time, valid_cases, invalid_inputs)
    assert_conversions(
        spark,
        compact_time,
        {"20240301T010203Z": datetime(2024, 3, 1, 1, 2, 3)},
        ["2024-03-01T01:02:03Z"],
    )


def test_compact_timestamp_truncates_to_seconds_even_in_dst_gap(spark):
    timestamps_df = make_df(
        spark, "moment timestamp_ntz", [(datetime(2024, 3, 10, 2, 30, 59, 999999),)]
    )
    assert (
        timestamps_df.select(format_compact_timestamp("moment")).first()[0]
        == "20240310T023059Z"
    )


def test_durations_ignore_dst_and_round_down(spark):
    start = datetime(2024, 3, 9, 12)
    ends = [start + timedelta(seconds=seconds) for seconds in (86400, -0.5, 0.5)]
    intervals_df = make_df(
        spark, "a timestamp_ntz, b timestamp_ntz", [(start, end) for end in ends]
    )
    assert [
        row[0] for row in intervals_df.select(seconds_between("a", "b")).collect()
    ] == [86400, -1, 0]
    bucket_diffs_df = intervals_df.select(
        time_bucket("b", timedelta(hours=1)) - time_bucket("a", timedelta(hours=1))
    )
    assert [row[0] for row in bucket_diffs_df.collect()] == [24, -1, 0]


def test_timezone_aware_datetimes_are_normalized_to_utc(spark):
    utc_plus_2 = timezone(timedelta(hours=2))
    timestamps = [
        datetime(2024, 1, 1, 5),
        datetime(2024, 1, 1, 5, tzinfo=UTC),
        datetime(2024, 1, 1, 7, tzinfo=utc_plus_2),
    ]
    assert set(spark.range(1).select(*map(instant, timestamps)).first()) == {
        datetime(2024, 1, 1, 5)
    }
