"""Train and apply the ML models on a directory of input tables.

Trained models and their evaluations are stored in ``database``, which defaults to scratch space.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.analytics.queries import REPORT_YEAR, daily_returns
from quotelake.analytics.returns import get_returns_for_year
from quotelake.learning import anomalies, risk, sectors, volume
from quotelake.learning.registry import store_model
from quotelake.models.readers import read_fact, read_prices
from quotelake.session import run_concurrently
from quotelake.sources.database import Database
from quotelake.sources.inputs import read_payloads, read_table
from quotelake.sources.scratch import materialize


def sector_imputation(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Predict a sector for every ticker, and store ``sector_classifier`` and its test accuracy."""
    texts = materialize(
        sectors.build_labelled_texts(read_payloads(spark, data_dir, "bronze_overview"))
    )
    classifier = sectors.train_classifier(texts)
    predictions = sectors.predict_sectors(texts, classifier)
    _store_model_and_evaluation(
        database or Database.scratch(spark),
        "sector_classifier",
        classifier,
        sectors.compute_test_accuracy(predictions),
    )
    return predictions


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 10, 1),
    database: Database | None = None,
) -> DataFrame:
    """Forecast volume from ``start_date`` on, training on earlier days. Store ``volume_forecaster`` and its errors."""
    features = materialize(
        volume.build_forecast_features(daily_returns(spark, data_dir))
    )
    forecaster = volume.train_forecaster(features, before=start_date)
    forecasts = volume.forecast(
        features.filter(col("price_date") >= start_date), forecaster
    )
    _store_model_and_evaluation(
        database or Database.scratch(spark),
        "volume_forecaster",
        forecaster,
        volume.compute_forecast_errors(forecasts),
    )
    return forecasts


def risk_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    database: Database | None = None,
) -> DataFrame:
    """Return each symbol's risk profile and segment, and store the cluster centres and scaling as ``risk_segments``."""
    returns = get_returns_for_year(
        year, read_prices(spark, data_dir), read_table(spark, data_dir, "trading_days")
    )
    profiles = materialize(risk.compute_risk_profiles(returns))
    segments = (database or Database.scratch(spark)).save(
        risk.RISK_SEGMENTS, risk.fit_segments(profiles)
    )
    return risk.assign_segments(profiles, segments)


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bar to detect bad ticks that pass the fixed range checks."""
    return anomalies.score_bars(
        read_fact(spark, data_dir, ["sector"]),
        read_table(spark, data_dir, "trading_days"),
    )


def _store_model_and_evaluation(
    database: Database, name: str, model: MLWritable | None, evaluation: DataFrame
) -> None:
    writes = [lambda: database.save(f"{name}_evaluation", evaluation)]
    if model is not None:
        writes.append(lambda: store_model(database, name, model))
    run_concurrently(database.spark, *writes)
