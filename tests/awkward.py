"""Small synthetic market dataset that is dense in ties, nulls, boundary values and malformed payloads."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import (
    bar,
    calendar_rows,
    overview_row,
    price_row,
    profile,
    raw_file,
    response_row,
    series,
    format_timestamp,
    weekdays,
)

SYMBOLS = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "aaa", "Ünï 😀", "", "～"]
DAYS = [
    day
    for day in weekdays(date(2023, 9, 1), date(2024, 12, 31))
    if (day.month, day.day) != (7, 4)
]

_UNUSABLE_PAYLOADS = [
    '{"Information": "slow down"}',
    '{"Note": null}',
    "{ }",
    "[]",
    "null",
    "12",
    '"text"',
    "",
    '{"Symbol": "AAA", "Name": "cut',
    '{"Symbol": "AAA"} trailing',
    '{"Symbol": "AAA"}{"Symbol": "BBB"}',
    '[{"Symbol": "AAA"}]',
    "{'Symbol': 'AAA'}",
    '{"symbol": "AAA", "flag": true, "count": 1.5}',
    '{"Symbol": {"Name": "AAA"}}',
    '{"Time Series (Daily)": {}}',
    '{"Time Series (Daily)": null}',
    '{"Time Series (Daily)": [{"2024-01-02": {"4. close": "1"}}]}',
    json.dumps({"Time Series (Daily)": json.dumps({"2024-01-02": bar("1")})}),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024",
    "2024-03",
    " 20240301T000000Z",
    "20240230T000000Z",
    "2024-03-01T24:00:00",
    "171000",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "N/A",
    "NaN",
    "1,5",
    " 7 ",
    "+8",
    "-3",
    "0",
    "1e2",
    "2.5",
    4,
    2.25,
    True,
    {"v": 1},
    "[1]",
]
_EDGE_CASE_BARS = {
    "2024-02-30": bar("5"),
    "2024-07": bar("N/A"),
    "latest": None,
    "1969-12-31": bar("5"),
    "2024-03-02": bar("200000.1234567895", volume="20000000000"),
    "2024-03-03": bar("5", high="4", low="6"),
}


def generate_edge_case_tables(
    seed: int = 7, allow_incomplete: bool = True
) -> dict[str, list[tuple]]:
    """Generate all input tables. If ``allow_incomplete`` is false, every staged bar has a symbol and a close."""
    random = Random(seed)
    profiles = [_random_profile_pull(random) for _ in range(420)]
    closes = _random_closes(random)
    prices = [_random_price_pull(random, closes, allow_incomplete) for _ in range(90)]
    return {
        "bronze_overview": profiles[:360] + profiles[:30],
        "bronze_time_series_daily": prices[:75] + prices[:6],
        "raw_files": _random_raw_files(random, profiles[340:] + prices[70:]),
        "api_responses": _random_responses(random),
        "watchlist": _random_watchlist(random),
        "trading_days": calendar_rows(DAYS),
        **_random_orders(random),
    }


def _random_timestamp(random: Random) -> str | None:
    """Sample from a few timestamps to force ties, covering month ends, two- and seven-day gaps and DST changes."""
    day = random.choice(
        [
            "03-10",
            "06-24",
            "06-29",
            "07-01",
            "09-30",
            "10-01",
            "11-03",
            "12-15",
            "12-20",
            "12-22",
        ]
    )
    timestamp = datetime.fromisoformat(f"2024-{day}") + timedelta(
        minutes=random.choice([0, 0, 10, 20, 59, 60, 150, 1439])
    )
    variants = [
        *[format_timestamp(timestamp)] * 6,
        f"{timestamp.isoformat()}Z",
        f"{(timestamp + timedelta(minutes=330)).isoformat()}+05:30",
        f"{(timestamp - timedelta(minutes=45)).isoformat(' ')}-00:45",
        f"{timestamp.isoformat(' ')}.000001",
        str(timestamp.date()),
        random.choice(_EDGE_CASE_TIMESTAMPS),
    ]
    return random.choice(variants)


def _random_profile_pull(random: Random) -> tuple:
    ticker = random.choice([*SYMBOLS[:-1], "AAA", "AAA", "AAA", "R1", "R2", "R3"])
    symbol = {"R1": "～", "R2": "R1", "R3": "R2"}.get(
        ticker, random.choice([ticker] * 9 + [None])
    )
    overrides = [
        {
            "Sector": random.choice(
                [None, "ENERGY", "Retail", "RETAIL ", "", ["RETAIL"], "[RETAIL]"]
            )
        },
        {"Name": random.choice([None, 42, True, '{"quoted": "name"}', "\x01mark"])},
        {"Exchange": random.choice([None, "Nasdaq", "AMEX"])},
        {
            "MarketCapitalization": random.choice(
                [*_EDGE_CASE_NUMBERS, "None", str(2**63), str(2**63 - 1)]
            )
        },
        dict.fromkeys(
            [
                "Name",
                "Sector",
                "Industry",
                "Exchange",
                "Country",
                "Currency",
                "MarketCapitalization",
            ]
        ),
    ]
    payload = profile(
        ticker, **random.choices([{}, *overrides], weights=[10, 3, 1, 1, 4, 0.5])[0]
    )
    return overview_row(
        symbol,
        _random_timestamp(random),
        random.choice(_UNUSABLE_PAYLOADS) if random.random() < 0.15 else payload,
    )


def _random_closes(random: Random) -> dict[str, list[float]]:
    """Generate random walks: the first three are highly correlated, the fourth copies the third, the fifth is flat."""
    market_returns = [random.gauss(0, 0.02) for _ in DAYS]
    closes = {}
    for index, symbol in enumerate(SYMBOLS):
        price, closes[symbol] = 50.0, []
        for log_return in market_returns:
            price *= math.exp(
                log_return + random.gauss(0, 0.003)
                if index < 3
                else random.gauss(0.4 * log_return, 0.02)
            )
            closes[symbol].append(round(price, 1))
    return closes | {"DDD": closes["CCC"], "EEE": [10.0] * len(DAYS)}


def _random_price_pull(
    random: Random, closes: dict[str, list[float]], allow_incomplete: bool
) -> tuple:
    symbol = random.choice(SYMBOLS)
    if random.random() < 0.2:
        return price_row(
            symbol, _random_timestamp(random), random.choice(_UNUSABLE_PAYLOADS)
        )
    start = random.choice([0, 60, 130, 210])
    bars = {}
    for day, close in list(zip(DAYS, closes[symbol]))[start : start + 140]:
        if symbol == "FFF" and day.month == 5:
            continue
        bars[day] = bar(
            str(close), str(1000 + day.day), high=str(close + 1), low=str(close - 1)
        )
        if random.random() < 0.03:
            field = random.choice(
                [
                    "1. open",
                    "2. high",
                    "3. low",
                    "5. volume",
                    *["4. close"] * allow_incomplete,
                ]
            )
            bars[day][field] = random.choice(_EDGE_CASE_NUMBERS)
        if allow_incomplete and random.random() < 0.003:
            bars[day] = random.choice([None, "12", 7, [], json.dumps(bar("1"))])
    bars |= dict(random.sample(list(_EDGE_CASE_BARS.items()), random.choice([0, 0, 2])))
    return price_row(
        None if allow_incomplete and random.random() < 0.06 else symbol,
        _random_timestamp(random),
        series(bars),
    )


def _random_raw_files(random: Random, rows: list[tuple]) -> list[tuple]:
    files = {}
    for index, row in enumerate(rows + rows[:10]):
        folder = row[2].lower()
        paths = [
            f"{folder}/{index}.json",
            f"{folder}/old/{index}.json",
            f"{folder}/{index}.json.tmp",
        ]
        path = random.choice(
            [None] * 6
            + [*paths, f"Overview/{index}.json", f"overview/moved {index}.json"]
        )
        path, modified_at, content = raw_file(
            row, path, datetime(2024, 12, random.choice([23, 24, 25]))
        )
        schema_mismatches = [content.replace('"_s', '"s'), content[:-1] + ',"n":1}']
        malformed = [
            content[:40],
            "",
            f"[{content}]",
            f"{content} x",
            *schema_mismatches,
        ]
        files[path] = (path, modified_at, random.choice([content] * 24 + malformed))
    replaced_file = raw_file(
        overview_row("AAA", "20240310T235900Z", profile("REPLACED"))
    )
    return [
        *(file for path, file in files.items() if path != replaced_file[0]),
        replaced_file,
    ]


def _random_responses(random: Random) -> list[tuple]:
    error_bodies = [
        '{"Error Message": "no"}',
        '{"Note": "slow", "Error Message": 7}',
        '{"Note": {"a": 1}}',
        "<html>",
    ]
    non_error_bodies = [
        '{"note": "x"}',
        '{"Information": {"Note": "x"}}',
        '["Note"]',
        '"Note"',
        "1.5",
        "null",
        "{}",
    ]
    delays = [0, 0, 0.4, 13, 13, 13, 47, 60, 60.000001, 300, 300.000001, 9000]
    rows = [response_row(0, datetime(2024, 3, 10, 23, 59))]
    for account in (1, 2):
        requested_at = datetime(2024, 3, 9, 23, 50)
        for _ in range(110):
            requested_at += timedelta(seconds=random.choice(delays))
            symbol = random.choice(
                ["AAA"] * 8 + ["aaa", "BRK/B", "TSX:RY", ".DJI", "_X", "50% +é"]
            )
            function = random.choice(
                ["OVERVIEW"] * 5 + ["TIME_SERIES_DAILY"] * 5 + ["Overview", "EARNINGS"]
            )
            payload = (
                series({"2024-03-08": bar(str(len(rows)))})
                if function[0] == "T"
                else profile(symbol, Name="Zoë")
            )
            body = random.choice(
                [json.dumps(payload, indent=1, ensure_ascii=False)] * 30
                + error_bodies
                + non_error_bodies
            )
            status = random.choice([200] * 20 + [399, 400, None])
            row = response_row(
                len(rows), requested_at, symbol, body, function, status, account
            )
            rows.append(row if random.random() < 0.97 else (*row[:-1], None))
    return rows + random.sample(rows, 20)


def _random_watchlist(random: Random) -> list[tuple]:
    dates = [None, None, date(2024, 12, 21), date(2024, 12, 22), date(2024, 12, 23)]
    return [
        (
            random.choice([*SYMBOLS, "NEVER"]),
            random.randrange(3),
            random.choice(dates),
            random.choice(dates),
        )
        for _ in range(50)
    ]


def _random_orders(random: Random) -> dict[str, list[tuple]]:
    def sample_timestamp() -> datetime | None:
        return random.choice(
            [
                None,
                *[datetime(1995, 1, 1) + timedelta(minutes=20 * random.randrange(400))]
                * 12,
            ]
        )

    orders = [
        (
            key,
            random.choice([None, 1, 1, 1, 2, 3]),
            sample_timestamp(),
            random.choice(["O", "O", "O", "o", None]),
            None,
        )
        for key in range(300)
    ]
    line_items = [
        (random.randrange(320), random.choice([1, None]), sample_timestamp())
        for _ in range(300)
    ]
    epoch_items = [
        (key, 1, day)
        for key in range(9)
        for day in (datetime(1969, 12, 31, 23), datetime(1970, 1, 1))
    ]
    return {"orders": orders, "lineitem": line_items + line_items[:20] + epoch_items}
