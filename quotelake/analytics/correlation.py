"""Co-movement analysis based on the correlation of symbols' daily returns over one year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from quotelake.analytics.returns import get_returns_for_year
from quotelake.models.calendar import number_trading_days
from quotelake.operators import similarity
from quotelake.operators.components import with_component
from quotelake.operators.relational import with_group_totals
from quotelake.sources.scratch import materialize


def build_return_series(
    prices: DataFrame, trading_days: DataFrame, year: int, min_days: int = 120
) -> DataFrame:
    """Build a standardised return ``vector`` and observation count (``days``) per symbol (``id``) for ``year``.

    Each series has one value per trading day, with missing returns filled with 0. Constant series are excluded.
    """
    calendar = number_trading_days(trading_days).filter(f"year(price_date) = {year}")
    first_day_number, num_days = calendar.selectExpr(
        "coalesce(min(day_number), 0)", "count(*)"
    ).first()
    series = (
        get_returns_for_year(year, prices, trading_days)
        .groupBy(col("symbol").alias("id"))
        .agg(
            expr("count(*) as days"),
            expr("min(log_return) as lowest"),
            expr("max(log_return) as highest"),
            expr(
                f"collect_list(struct(day_number - {first_day_number} as position, log_return)) as points"
            ),
        )
        .filter(
            f"days >= {min_days} and (lowest < highest or (lowest != 0 and days < {num_days}))"
        )
    )
    vector = similarity.standardize_series(
        "points.position", "points.log_return", num_days
    )
    return series.select("id", "days", vector.alias("vector"))


def find_industry_peers(
    series: DataFrame, profiles: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each symbol's ``top_n`` most correlated peers in the same industry."""
    vectors = _join_industries(series, profiles)
    peers = similarity.find_nearest_neighbours(vectors, ["industry"], top_n).join(
        vectors, "id"
    )
    return peers.selectExpr(
        "id as symbol",
        "position",
        "neighbour as peer",
        "industry",
        "similarity as correlation",
    )


def find_comovement_clusters(
    series: DataFrame, profiles: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Cluster each industry's symbols into connected components, linking pairs with correlation >= ``threshold``."""
    vectors = _join_industries(series, profiles)
    edges = materialize(
        similarity.summarize_similarity_graph(vectors, ["industry"], threshold)
    )
    clustered = with_component(
        vectors.select("id", "industry"),
        "id",
        edges.select("id", "anchor"),
        "cluster_id",
    )
    degrees = edges.groupBy("id").agg(F.sum("links").alias("links"))
    return (
        with_group_totals(clustered, ["cluster_id"], count("*").alias("cluster_size"))
        .join(degrees, "id", "left")
        .selectExpr(
            "id as symbol",
            "industry",
            "cluster_id",
            "cluster_size",
            "coalesce(links, 0) as links",
        )
    )


def find_correlated_pairs(series: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Find symbol pairs market-wide with correlation >= ``threshold``. May miss a few, but has no false positives."""
    return similarity.find_similar_pairs(materialize(series), threshold).toDF(
        "symbol_a", "symbol_b", "correlation"
    )


def compute_factor_loadings(series: DataFrame) -> DataFrame:
    """Compute each symbol's correlation with the first principal component, and the explained variance ratio."""
    vectors = materialize(series)
    factor, variance_ratio = similarity.compute_principal_direction(vectors)
    weights = ", ".join(f"{weight!r}D" for weight in factor)
    products = (
        f"zip_with(vector, cast(array({weights}) as array<double>), (a, b) -> a * b)"
    )
    loading = expr(
        f"aggregate({products}, 0D, (total, term) -> total + term) as loading"
    )
    return vectors.select(
        col("id").alias("symbol"),
        "days",
        loading,
        lit(variance_ratio).alias("explained_share"),
    )


def _join_industries(series: DataFrame, profiles: DataFrame) -> DataFrame:
    industries = profiles.filter("industry is not null").selectExpr(
        "ticker as id", "industry"
    )
    return materialize(series.join(industries, "id").select("id", "industry", "vector"))
