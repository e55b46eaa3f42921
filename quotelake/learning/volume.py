"""Forecast each symbol's next daily volume from its trading history."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lag, log, row_number

from quotelake.analytics.returns import symbol_date_window

HISTORY_ROWS = 20

# Volume features are log ratios to the previous volume, so one model works for symbols of any size.
_FEATURES = [
    "mean_5 - naive",
    "mean_20 - naive",
    "before_last - naive",
    "least(coalesce(abs(last_return), 0), 0.2)",
    *(f"double(weekday(price_date) = {weekday})" for weekday in range(1, 5)),
]


def build_forecast_features(returns: DataFrame) -> DataFrame:
    """Return log volume (``actual``), its lag (``naive``) and features (``inputs``) per traded day with enough history.

    Features use only the calendar and earlier rows, to avoid look-ahead bias.
    """
    window = symbol_date_window()
    history = (
        returns.filter("volume > 0")
        .withColumn("actual", log("volume"))
        .withColumns(
            {
                "position": row_number().over(window),
                "naive": lag("actual").over(window),
                "before_last": lag("actual", 2).over(window),
                "last_return": lag("log_return").over(window),
                "mean_5": avg("actual").over(window.rowsBetween(-5, -1)),
                "mean_20": avg("actual").over(window.rowsBetween(-HISTORY_ROWS, -1)),
            }
        )
    )
    eligible = history.filter(f"position > {HISTORY_ROWS}")
    return eligible.selectExpr(
        "symbol",
        "price_date",
        "actual",
        "naive",
        f"array({', '.join(_FEATURES)}) as inputs",
    )


def train_forecaster(features: DataFrame, before: date) -> LinearRegressionModel | None:
    """Fit a ridge regression of log volume change on rows prior to ``before``. Return ``None`` if there are none."""
    training = features.filter(col("price_date") < before)
    if training.isEmpty():
        return None
    examples = training.select(
        array_to_vector(col("inputs")).alias("features"),
        expr("actual - naive as label"),
    )
    return LinearRegression(regParam=1e-4).fit(examples)


def forecast(
    features: DataFrame, forecaster: LinearRegressionModel | None
) -> DataFrame:
    """Add the ``predicted`` log volume, falling back to the previous value if there is no model."""
    terms = ["naive"]
    if forecaster is not None:
        weights = forecaster.coefficients.toArray().tolist()
        terms += [
            f"{forecaster.intercept!r}D",
            *(f"{weight!r}D * inputs[{i}]" for i, weight in enumerate(weights)),
        ]
    return features.selectExpr(
        "symbol", "price_date", "actual", "naive", f"{' + '.join(terms)} as predicted"
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of the naive previous-volume baseline."""
    rmse_exprs = (
        f"sqrt(avg(pow({name} - actual, 2))) as {name}_rmse"
        for name in ("predicted", "naive")
    )
    return forecasts.selectExpr("count(*) as cases", *rmse_exprs)
