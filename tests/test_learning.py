"""Tests for the ML models: holdout accuracy, data leakage, injected events and scoring with persisted models."""

from __future__ import annotations

import math
from datetime import date, datetime, time
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import expr

from quotelake.analytics.queries import daily_returns, split_adjusted_prices
from quotelake.learning import queries, risk, sectors, volume
from quotelake.learning.registry import model_path
from quotelake.sources.inputs import read_payloads
from quotelake.sources.scratch import materialize
from quotelake.sources.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    bar,
    calendar_rows,
    make_df,
    overview_row,
    price_row,
    profile,
    series,
    format_timestamp,
    weekdays,
    write_tables,
)
from tests.comparing import collect_rows, get_reference_sql_rows

DAYS = weekdays(date(2024, 1, 1), date(2024, 11, 29))


def test_sector_classifier_is_accurate_without_label_leakage(
    spark, data_root, database
):
    data_dir = str(data_root / "sf0.1")
    rows = queries.sector_imputation(spark, data_dir, database).collect()
    accuracy = np.mean(
        [row.sector == row.predicted_sector for row in rows if row.role == "test"]
    )
    staged_sectors = {
        (row["ticker"], row["sector"])
        for row in get_reference_sql_rows("stg_overview", data_dir)
    }
    assert {(row.ticker, row.sector) for row in rows} == staged_sectors
    assert {row.predicted_sector for row in rows} <= {
        row.sector for row in rows if row.role == "train"
    }
    assert accuracy >= 0.75 and all(0 <= row.confidence <= 1 for row in rows)
    assert database.read(
        Table("sector_classifier_evaluation", "accuracy double")
    ).first()[0] == pytest.approx(accuracy)

    texts_df = materialize(
        sectors.build_labelled_texts(read_payloads(spark, data_dir, "bronze_overview"))
    )
    relabelled_df = texts_df.withColumn(
        "sector", expr("if(role = 'test', 'CHANGED', sector)")
    )
    saved_model = PipelineModel.load(model_path(database, "sector_classifier"))
    for classifier in (saved_model, sectors.train_classifier(relabelled_df)):
        predictions_df = sectors.predict_sectors(relabelled_df, classifier).select(
            "ticker", "predicted_sector"
        )
        assert dict(predictions_df.collect()) == {
            row.ticker: row.predicted_sector for row in rows
        }


@pytest.mark.parametrize("rows", [8, 19, 20, 200])
def test_majority_class_terms_are_retained_across_training_sizes(spark, rows):
    samples = [("OIL", ["drills", "oil"])] * 3 + [("BANKS", ["lends", "money"])]
    train_rows = [(f"T{n}", "train", *samples[n % 4]) for n in range(rows)]
    eval_rows = [
        ("X", "test", "OIL", ["drills"]),
        ("Y", "test", "BANKS", ["money"]),
        ("WORDLESS", "unlabelled", None, []),
    ]
    texts_df = make_df(
        spark,
        "ticker string, role string, sector string, words array<string>",
        train_rows + eval_rows,
    )
    predictions_df = sectors.predict_sectors(
        texts_df, sectors.train_classifier(texts_df)
    )
    confidence = dict(predictions_df.select("ticker", "confidence").collect())
    assert (
        predictions_df.filter("predicted_sector != sector").isEmpty()
        and confidence["X"] > confidence["WORDLESS"]
    )


@pytest.mark.parametrize(
    ("sector", "expected"), [(None, (None, None)), ("", ("", 1.0))]
)
def test_sector_imputation_with_zero_or_one_class(spark, tmp_path, sector, expected):
    pulls = [
        overview_row("A", None, {"Symbol": "AAA", "Sector": sector}),
        overview_row("B", None, {"Symbol": "BBB"}),
    ]
    predictions_df = queries.sector_imputation(
        spark, write_tables(tmp_path, bronze_overview=pulls)
    )
    assert collect_rows(predictions_df, "predicted_sector", "confidence") == {
        expected: 2
    }


def test_volume_forecast_beats_naive_baseline_without_lookahead(
    spark, data_dir, database
):
    rows = queries.volume_forecast(spark, data_dir, database=database).collect()
    errors = np.array(
        [(row.predicted - row.actual, row.naive - row.actual) for row in rows]
    )
    rmse, naive_rmse = np.sqrt(np.mean(errors**2, axis=0))
    assert len(rows) >= 1000 and rmse <= 0.95 * naive_rmse
    metrics = database.read(
        Table(
            "volume_forecaster_evaluation", "predicted_rmse double, naive_rmse double"
        )
    ).first()
    assert tuple(metrics) == pytest.approx((rmse, naive_rmse))

    returns = get_reference_sql_rows("daily_returns", data_dir)
    volumes = sorted(
        (row["symbol"], row["price_date"], row["volume"])
        for row in returns
        if (row["volume"] or 0) > 0
    )
    expected = {
        (symbol, day): math.log(volumes[n - 1][2])
        for n, (symbol, day, _) in enumerate(volumes)
        if day >= date(2024, 10, 1) and n >= 20 and volumes[n - 20][0] == symbol
    }
    assert {row[:2]: row.naive for row in rows} == pytest.approx(expected)

    cutoff_date = date(2024, 11, 1)
    perturbed_df = daily_returns(spark, data_dir).withColumns(
        {
            name: expr(f"if(price_date >= '{cutoff_date}', 3 * {name}, {name})")
            for name in ("volume", "log_return")
        }
    )
    saved_model = LinearRegressionModel.load(model_path(database, "volume_forecaster"))
    rescored = {
        row[:2]: row.predicted
        for row in volume.forecast(
            volume.build_forecast_features(perturbed_df), saved_model
        ).collect()
    }
    assert all(
        rescored[row[:2]] == row.predicted
        for row in rows
        if row.price_date <= cutoff_date
    )


@pytest.mark.parametrize("training_cases", [0, 1, 9])
def test_volume_forecast_matches_naive_baseline_with_insufficient_training_data(
    spark, tmp_path, training_cases
):
    days = DAYS[DAYS.index(date(2024, 10, 1)) - 20 - training_cases :]
    pulls = [price_row("A", None, series({day: bar("5") for day in days}))]
    data_dir = write_tables(
        tmp_path, bronze_time_series_daily=pulls, trading_days=calendar_rows(DAYS)
    )
    rows = queries.volume_forecast(spark, data_dir).collect()
    assert rows and all(row.predicted == pytest.approx(row.naive) for row in rows)


def test_risk_segments_have_low_inertia_and_are_independent_of_row_order(
    spark, data_dir, database
):
    segmented_df = queries.risk_profile_clusters(spark, data_dir, database=database)
    rows = segmented_df.collect()
    points, clusters = np.array([row[1:3] for row in rows]), np.array(
        [row.cluster for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    inertia = sum(
        points[clusters == n].var(axis=0).sum() * (clusters == n).sum()
        for n in set(clusters)
    )
    assert (
        len(rows) >= 50
        and set(clusters) <= set(range(5))
        and inertia <= 0.4 * points.size
    )

    shuffled_df = materialize(
        segmented_df.drop("cluster").repartition(3).sortWithinPartitions("liquidity")
    )
    for segments in (database.read(risk.RISK_SEGMENTS), risk.fit_segments(shuffled_df)):
        assert collect_rows(
            risk.assign_segments(shuffled_df, segments)
        ) == collect_rows(segmented_df)


def test_equal_risk_profiles_share_a_segment(spark):
    rows = [("A", 0.1, 5.0), ("B", 0.1, 5.0), ("C", 0.1, 6.0)]
    profiles_df = make_df(
        spark, "symbol string, movement double, liquidity double", rows
    )
    clusters = dict(
        risk.assign_segments(profiles_df, risk.fit_segments(profiles_df))
        .select("symbol", "cluster")
        .collect()
    )
    assert clusters["A"] == clusters["B"] != clusters["C"]


def make_company_data(
    symbol: str, splits=None, shocks=None, missing=range(0), ticks=None
) -> tuple[list[tuple], tuple]:
    """Generate weekly profiles and one price pull for a synthetic company. Events are keyed by index in ``DAYS``."""
    rng = Random(symbol)
    price = 100.0
    shares = 1e6
    profiles = []
    bars = {}
    for n, day in enumerate(DAYS):
        shares *= (splits or {}).get(n, 1)
        open_price = (
            price
            * (shocks or {}).get(n, 1)
            / (splits or {}).get(n, 1)
            * rng.lognormvariate(0, 0.003)
        )
        price = open_price * rng.lognormvariate(0, 0.01)
        high = max(open_price, price) * 1.004
        low = min(open_price, price) / 1.004
        if n not in missing:
            bars[day] = bar(
                price,
                int(shares / 100 * rng.lognormvariate(0, 0.15)),
                open_price,
                high,
                low,
            )
            for key, factor in (ticks or {}).get(n, {}).items():
                bars[day][key] *= factor
        if n % 5 == 0:
            payload = profile(symbol, MarketCapitalization=int(price * shares))
            profiles.append(
                overview_row(
                    symbol, format_timestamp(datetime.combine(day, time(22))), payload
                )
            )
    return profiles, price_row(symbol, None, series(bars))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    bad_ticks = {
        30: {"4. close": 10},
        60: dict.fromkeys(["1. open", "2. high", "3. low", "4. close"], 2),
        90: {"5. volume": 1000},
        120: {"2. high": 0.95},
        150: {"4. close": 0},
    }
    companies = [
        make_company_data("SPLITS", splits={52: 2, 101: 1.5, 153: 0.1}),
        make_company_data("HIDDEN", splits={70: 4}, missing=range(60, 80)),
        make_company_data("CRASH", shocks={52: 0.5, 120: 0.57}),
        make_company_data("DRIFT", shocks={70: 0.25}, missing=range(60, 80)),
        make_company_data("TICKS", ticks=bad_ticks),
        make_company_data("QUIET"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        bronze_overview=[row for profiles, _ in companies for row in profiles],
        bronze_time_series_daily=[pull for _, pull in companies],
        trading_days=calendar_rows(DAYS),
    )


def test_split_detection_ignores_crashes_drift_and_bad_ticks(spark, planted):
    rows = (
        split_adjusted_prices(spark, planted).orderBy("symbol", "price_date").collect()
    )
    detected_splits = {
        (row.symbol, DAYS.index(row.price_date)): row.split_ratio
        for row in rows
        if row.split_ratio
    }
    assert detected_splits == {
        ("SPLITS", 52): 2,
        ("SPLITS", 101): 1.5,
        ("SPLITS", 153): 0.1,
        ("HIDDEN", 80): 4,
    }
    adjusted = [row for row in rows if row.symbol == "SPLITS"]
    assert (
        adjusted[0].adjustment_factor,
        adjusted[-1].adjustment_factor,
    ) == pytest.approx((0.3, 1))
    assert (
        np.abs(np.diff(np.log([row.adjusted_close for row in adjusted]))).max() < 0.06
    )
    traded_values = [float(row.close_price) * row.volume for row in rows]
    assert [row.adjusted_close * row.adjusted_volume for row in rows] == pytest.approx(
        traded_values
    )


def test_only_injected_bad_ticks_are_flagged_as_anomalies(spark, planted):
    anomalies = (
        queries.bar_anomaly_scores(spark, planted).filter("is_anomaly").collect()
    )
    reasons = {
        (row.symbol, DAYS.index(row.price_date)): row.reason for row in anomalies
    }
    assert set(reasons) == {("TICKS", n) for n in (30, 60, 90, 120, 150)}
    expected = [
        "close_spike",
        "unusual_volume",
        "prices_out_of_order",
        "impossible_value",
    ]
    assert [reasons["TICKS", n] for n in (60, 90, 120, 150)] == expected


def test_edge_case_bars_are_all_scored_and_adjusted(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables())
    expected = {
        (row["symbol"], row["price_date"]): 1
        for row in get_reference_sql_rows("stg_daily_prices", data_dir)
    }
    scored_df = queries.bar_anomaly_scores(spark, data_dir).filter(
        "anomaly_score between 0 and 1000"
    )
    adjusted_df = split_adjusted_prices(spark, data_dir).filter("adjustment_factor > 0")
    assert collect_rows(scored_df, "symbol", "price_date") == expected
    assert collect_rows(adjusted_df, "symbol", "price_date") == expected
