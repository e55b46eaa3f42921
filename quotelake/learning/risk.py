"""Cluster symbols into risk segments by volatility and liquidity."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from quotelake.session import run_concurrently, create_report_df
from quotelake.sources.tables import Table

RISK_SEGMENTS = Table(
    "risk_segments",
    "cluster int, movement_centre double, liquidity_centre double, "
    "movement_mean double, movement_scale double, liquidity_mean double, liquidity_scale double",
)

_MEASURES = ("movement", "liquidity")
_SYMBOLS_PER_TASK = 500_000
_RESTARTS = 4


def compute_risk_profiles(returns: DataFrame, min_days: int = 60) -> DataFrame:
    """Compute each symbol's mean absolute log return (``movement``) and mean log traded value (``liquidity``)."""
    return (
        returns.filter("log_return is not null and volume > 0")
        .groupBy("symbol")
        .agg(
            expr("avg(abs(log_return)) as movement"),
            expr("avg(ln(double(close_price) * volume)) as liquidity"),
            expr("count(*) as days"),
        )
        .filter(f"days >= {min_days}")
        .drop("days")
    )


def fit_segments(profiles: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Fit k-means on standardised profiles and return the centres and scaling. ``profiles`` should be materialized."""
    means = (f"avg({m}) as {m}_mean" for m in _MEASURES)
    scales = (
        f"if(min({m}) < max({m}), stddev_pop({m}), 1) as {m}_scale" for m in _MEASURES
    )
    scaling = (
        profiles.selectExpr("count(*) as symbols", *means, *scales).first().asDict()
    )
    segments = (
        {
            "cluster": cluster,
            "movement_centre": movement,
            "liquidity_centre": liquidity,
            **scaling,
        }
        for cluster, (movement, liquidity) in enumerate(
            _fit_centres(profiles, scaling, n_clusters)
        )
    )
    return create_report_df(profiles.sparkSession, segments, RISK_SEGMENTS.schema)


def assign_segments(profiles: DataFrame, segments: DataFrame) -> DataFrame:
    """Assign each symbol, including unseen ones, to the nearest ``cluster``, numbered by increasing volatility."""
    distances = []
    for segment in segments.collect():
        squared_diffs = (
            f"pow({_standardise_sql(m, segment)} - {segment[f'{m}_centre']!r}D, 2)"
            for m in _MEASURES
        )
        distances.append(
            f"struct({' + '.join(squared_diffs)} as distance, {segment['cluster']} as cluster)"
        )
    nearest_sql = (
        f"array_min(array({', '.join(distances)})).cluster"
        if distances
        else "int(null)"
    )
    return profiles.withColumn("cluster", expr(nearest_sql))


def _fit_centres(
    profiles: DataFrame, scaling: dict, n_clusters: int
) -> list[list[float]]:
    """Return the centres of the best of several k-means runs, since an outlier can trap one in a local optimum."""
    if not scaling["symbols"]:
        return []
    # Initialisation samples by position, so partition and sort by symbol to make it independent of input row order.
    n_partitions = 2 + scaling["symbols"] // _SYMBOLS_PER_TASK
    partitioned = profiles.repartition(n_partitions, "symbol").sortWithinPartitions(
        "symbol"
    )
    feature_array = expr(
        f"array({', '.join(_standardise_sql(m, scaling) for m in _MEASURES)})"
    )
    features = partitioned.select(array_to_vector(feature_array).alias("features"))
    runs = (
        partial(KMeans(k=n_clusters, seed=seed, tol=0.01).fit, features)
        for seed in range(_RESTARTS)
    )
    best_model = min(
        run_concurrently(profiles.sparkSession, *runs),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def _standardise_sql(measure: str, scaling: dict | Row) -> str:
    return f"({measure} - {scaling[f'{measure}_mean']!r}D) / {scaling[f'{measure}_scale']!r}D"
