"""Tests that compare approximate reports with exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from quotelake.analytics import queries, sketches
from quotelake.sources.inputs import Bronze
from tests.comparing import get_reference_sql_rows


@pytest.fixture(scope="module")
def yearly_series(data_root) -> tuple[list[str], np.ndarray]:
    moves_by_symbol = defaultdict(dict)
    for row in get_reference_sql_rows("yearly_series", str(data_root / "sf0.1")):
        moves_by_symbol[row["symbol"]][row["trade_date"]] = row["move"]
    symbols = sorted(moves_by_symbol)
    return symbols, np.array(
        [
            [move for _, move in sorted(moves_by_symbol[symbol].items())]
            for symbol in symbols
        ]
    )


def test_correlated_pairs_have_no_false_positives_and_high_recall(
    spark, data_root, yearly_series
):
    symbols, series = yearly_series
    correlations = np.corrcoef(series)
    expected = {
        (symbols[a], symbols[b]): correlations[a, b]
        for a, b in np.argwhere(np.triu(correlations, 1) >= 0.9)
    }
    rows = queries.approx_correlated_pairs(spark, str(data_root / "sf0.1")).collect()
    actual = {(row.symbol_a, row.symbol_b): row.correlation for row in rows}
    assert len(rows) == len(actual) >= 0.95 * len(expected) > 0
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


def test_factor_loadings_match_first_principal_component(
    spark, data_root, yearly_series
):
    symbols, series = yearly_series
    variances, components = np.linalg.eigh(np.corrcoef(series))
    loadings = (
        components[:, -1] * np.sqrt(variances[-1]) * np.sign(components[:, -1].sum())
    )
    rows = queries.market_factor_loadings(spark, str(data_root / "sf0.1")).collect()
    assert {row.symbol: row.loading for row in rows} == pytest.approx(
        dict(zip(symbols, loadings)), abs=1e-9
    )
    assert list({row.explained_share for row in rows}) == [
        pytest.approx(np.mean(loadings**2))
    ]


def test_distinct_counts_are_within_tolerance_per_month_range_and_overall(
    spark, data_dir, database
):
    pulls = defaultdict(list)
    for row in get_reference_sql_rows("bronze_pulls", data_dir):
        if row["symbol"] is not None and row["pulled_at"]:
            month = row["pulled_at"].strftime("%Y-%m")
            for period in (
                month,
                "all",
                *["2024-03/2024-05"] * ("2024-03" <= month <= "2024-05"),
            ):
                pulls[row["table_name"], period].append(
                    (row["symbol"], row["pulled_at"])
                )
    estimates = queries.approx_monthly_distincts(spark, data_dir, database).collect()
    estimates += sketches.estimate_month_range(
        database.read(sketches.MONTHLY_SKETCHES), "2024-03", "2024-05"
    ).collect()
    assert sorted(row[:2] for row in estimates) == sorted(pulls)
    for row in estimates:
        expected_pulls = pulls[row.table_name, row.period]
        assert row.row_count == len(expected_pulls)
        assert row.pulls == pytest.approx(len(set(expected_pulls)), rel=0.05, abs=2)
        assert row.symbols == pytest.approx(
            len({symbol for symbol, _ in expected_pulls}), rel=0.05, abs=2
        )


def test_volume_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    volumes = defaultdict(list)
    for row in get_reference_sql_rows("fct_daily_prices", data_dir):
        if row["volume"] is not None:
            volumes[row["sector"], row["price_date"].replace(day=1)].append(
                row["volume"]
            )
    rows = queries.approx_volume_quantiles(spark, data_dir).collect()
    assert len(rows) == len(volumes)
    for row in rows:
        assert_quantiles_within_tolerance(row, np.array(volumes[row.sector, row.month]))


def test_volume_quantiles_preserve_bigint_precision_in_large_group(spark):
    base = 2**62 + 1
    columns = [
        "'A' as sector",
        "date '2024-01-02' as price_date",
        f"{base} + 2 * id as volume",
    ]
    fact_df = spark.range(0, 200_000, 1, 7).selectExpr(*columns)
    assert_quantiles_within_tolerance(
        sketches.estimate_volume_quantiles(fact_df).first(),
        base + 2 * np.arange(200_000),
    )


def assert_quantiles_within_tolerance(row, volumes: np.ndarray) -> None:
    assert (row.bars, row.min_volume, row.max_volume) == (
        len(volumes),
        volumes.min(),
        volumes.max(),
    )
    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert estimate in volumes
        assert (volumes < estimate).sum() <= (quantile + 0.005) * len(volumes) + 1
        assert (volumes <= estimate).sum() >= (quantile - 0.005) * len(volumes) - 1


def test_heavy_hitters_match_exact_counts_within_tolerance(spark, data_dir):
    bronze_rows = get_reference_sql_rows("bronze_rows", data_dir)
    counts = Counter(
        (row["table_name"], row["symbol"])
        for row in bronze_rows
        if row["symbol"] is not None
    )
    totals = Counter(name for name, _ in counts.elements())
    heavy_hitters = {
        row[:2]: row for row in queries.approx_heavy_symbols(spark, data_dir).collect()
    }
    assert {
        key for key, row_count in counts.items() if row_count >= 0.01 * totals[key[0]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert (
            row.table_rows == totals[key[0]] and counts[key] >= 0.005 * row.table_rows
        )
        assert abs(row.estimated_rows - counts[key]) <= 0.005 * row.table_rows


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = """
        case when id < 3000 then 'early' when id % 3 = 0 then 'hot' when id % 210 = 1 then 'light'
             else string(id) end"""
    symbols_df = spark.range(0, 300_000, 1, 5).selectExpr(f"{symbol_expr} as symbol")
    heavy_hitters = {
        row.symbol: row.estimated_rows
        for row in sketches.find_heavy_hitter_symbols(
            Bronze(symbols_df, symbols_df.limit(0))
        ).collect()
    }
    assert heavy_hitters == pytest.approx({"hot": 99_000, "early": 3000}, abs=1500)
