from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from quotelake.models.tables import MODELS
from quotelake.quality.queries import declared_rule_checks
from quotelake.quality.quota import schedule_due_requests, compute_quota_usage
from quotelake.quality.rules import RULE_REPORT, run_rules
from tests.builders import bronze, make_df, response_row, table
from tests.comparing import collect_rows, get_reference_sql_rows

ROWS = [("a", 1), ("a", 1), ("A", 5), (None, 10), (None, 10), ("it's", None)]
# (kind, columns, bounds, accepted values, expected failure count on ROWS). The count is None for an invalid rule.
CASES = [
    ("not_null", ["text"], None, None, 2),
    ("unique", ["text"], None, None, 1),
    ("unique", ["text", "number"], None, None, 2),
    ("unique", ["text", "text"], None, None, 2),
    ("accepted_values", ["text"], None, ["a", "it's", None], 1),
    ("accepted_values", ["text"], None, None, 4),
    ("between", ["number"], (1.0, 5.0), None, 2),
    ("between", ["number"], (1.5, None), None, 2),
    ("between", ["number"], None, None, 0),
    ("row_count", ["ignored"], (6.0, 6.0), None, 0),
    ("row_count", None, (None, 5.0), None, 1),
    ("not_null", ["TEXT"], None, None, None),
    ("not_null", ["text", "number"], None, None, None),
    ("not_null", [None], None, None, None),
    ("unique", [], None, None, None),
    ("between", ["text"], (0.0, 1.0), None, None),
    ("accepted_values", ["number"], None, ["1"], None),
    ("increasing", ["number"], None, None, None),
]


def test_each_rule_kind_counts_failures_and_invalid_rules_do_not_block_others(spark):
    severities = ["warn", "error", None, "WARN"]
    rules = [
        (n, "things", *case[:4], severities[n % 4]) for n, case in enumerate(CASES)
    ]
    rules.append((-1, "unknown", "row_count", None, None, None, None))
    report_df = run_rules(
        table(spark, "check_rules", rules),
        {"things": make_df(spark, "text string, number int", ROWS)},
    )
    expected = [
        (
            n,
            failures,
            (
                "invalid"
                if failures is None
                else "pass" if not failures else "warn" if n % 4 == 0 else "error"
            ),
        )
        for n, (*_, failures) in enumerate(CASES)
    ]
    assert collect_rows(report_df) == Counter([*expected, (-1, None, "invalid")])


def brute_force_failures(rule: dict, rows: list[dict]) -> int | None:
    min_value = (rule["bounds"] or {}).get("min_value")
    max_value = (rule["bounds"] or {}).get("max_value")

    def is_out_of_bounds(value) -> bool:
        return (min_value is not None and float(value) < min_value) or (
            max_value is not None and float(value) > max_value
        )

    if rule["kind"] == "row_count":
        return int(is_out_of_bounds(len(rows)))
    if not rule["column_names"] or not set(rule["column_names"]) <= set(rows[0]):
        return None
    keys = [tuple(row[column] for column in rule["column_names"]) for row in rows]
    values = [first for first, *_ in keys if first is not None]
    match rule["kind"], values[0]:
        case "unique", _:
            return sum(
                count > 1 for key, count in Counter(keys).items() if key != (None,)
            )
        case "not_null", _:
            return len(rows) - len(values)
        case "accepted_values", str():
            return sum(value not in rule["accepted"] for value in values)
        case "between", int() | Decimal():
            return sum(map(is_out_of_bounds, values))
    return None


def test_declared_rules_match_brute_force_and_are_reported(spark, data_dir, database):
    models = {name: get_reference_sql_rows(name, data_dir) for name in MODELS}
    expected = {
        rule["rule_id"]: (
            brute_force_failures(rule, models[rule["model"]])
            if rule["model"] in models
            else None
        )
        for rule in pq.read_table(f"{data_dir}/check_rules.parquet").to_pylist()
    }
    report_df = declared_rule_checks(spark, data_dir, database)
    assert dict(report_df.select("rule_id", "failures").collect()) == expected
    assert collect_rows(database.read(RULE_REPORT)) == collect_rows(report_df)


def test_due_requests_stay_within_quota(spark):
    watchlist_df = table(
        spark,
        "watchlist",
        [(f"S{n}", 1, None, None) for n in range(30)] + [("S0", 2, None, None)],
    )
    due_requests = schedule_due_requests(
        watchlist_df, bronze(spark), datetime(2024, 3, 9)
    ).collect()
    responses = [
        response_row(n, row.request_at, row.symbol, account=row.account_id)
        for n, row in enumerate(due_requests)
    ]
    usage = collect_rows(
        compute_quota_usage(table(spark, "api_responses", responses)),
        "account_id",
        "requests",
        "over_minute_limit",
    )
    assert usage == Counter([(1, 25, 0), (1, 25, 0), (1, 8, 0), (2, 2, 0)])
