"""Report queries over a directory of input tables. Each query builds the models it needs from the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quotelake.analytics import (
    companies,
    correlation,
    market,
    returns,
    sectors,
    sketches,
    splits,
)
from quotelake.models.companies import (
    get_company_snapshots,
    build_company_scd2,
    get_latest_profiles,
)
from quotelake.models.fact import join_prices_to_dimension
from quotelake.models.readers import (
    read_bars,
    read_dimension,
    read_fact,
    read_prices,
    read_profiles,
    read_pulls,
)
from quotelake.sources.database import Database
from quotelake.sources.inputs import read_bronze, read_table
from quotelake.sources.scratch import materialize

REPORT_YEAR = 2024


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and log close-to-close returns per symbol and trading day."""
    return returns.daily_returns(*_read_prices_and_calendar(spark, data_dir))


def rolling_price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, the trailing one-year high and rolling volatility."""
    return returns.compute_rolling_indicators(daily_returns(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and EWMA volatility over each symbol's full history."""
    return returns.compute_exponential_averages(daily_returns(spark, data_dir))


def calendar_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled closes per symbol and trading day, with their staleness in trading days."""
    return returns.forward_fill_closes(*_read_prices_and_calendar(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown."""
    return returns.max_drawdown(_read_valid_closes(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market beta and R-squared per symbol and year."""
    return market.compute_market_beta(daily_returns(spark, data_dir))


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quintile portfolios formed monthly on three-month momentum."""
    return market.compute_momentum_quintiles(
        read_bars(spark, data_dir), read_table(spark, data_dir, "trading_days")
    )


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly OHLCV bars, with sector and market cap as of each month's last daily bar."""
    return sectors.resample_to_monthly_bars(
        read_fact(spark, data_dir, ["sector", "market_cap"])
    )


def sector_cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily index per sector, weighted by the previous trading day's market caps."""
    return sectors.compute_cap_weighted_index(
        _read_valid_closes(spark, data_dir), read_dimension(spark, data_dir)
    )


def sector_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three gainers and losers per sector and day."""
    return sectors.find_top_movers(
        _read_valid_closes(spark, data_dir), read_dimension(spark, data_dir)
    )


def traded_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trading activity by point-in-time exchange, sector and month, with subtotals."""
    return sectors.compute_traded_value_rollup(
        read_fact(spark, data_dir, ["exchange", "sector"])
    )


def lookahead_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much trading activity would be attributed to the wrong sector if current profiles were used."""
    pulls = materialize(read_pulls(spark, data_dir))
    fact = join_prices_to_dimension(
        read_prices(spark, data_dir),
        build_company_scd2(get_company_snapshots(pulls)),
        ["sector"],
    )
    return sectors.compute_lookahead_bias(fact, get_latest_profiles(pulls))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars adjusted for detected stock splits."""
    return splits.adjust_for_splits(read_fact(spark, data_dir, ["market_cap"]))


def company_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every company rename, reclassification, exchange change and market cap update."""
    return companies.build_change_log(
        get_company_snapshots(read_pulls(spark, data_dir))
    )


def company_classification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's sector, industry and exchange history. Market cap updates do not start a new version."""
    return companies.build_classification_history(read_dimension(spark, data_dir))


def company_month_end_snapshots(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return company snapshots as of each month end, ranked by market cap within each sector."""
    return companies.build_month_end_snapshots(read_dimension(spark, data_dir), year)


def ticker_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols and tickers that belong to the same company, following renames transitively."""
    return companies.resolve_ticker_identities(read_pulls(spark, data_dir))


def industry_peer_correlation(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each company's top three industry peers by return correlation."""
    return correlation.find_industry_peers(
        _read_return_series(spark, data_dir, year), read_profiles(spark, data_dir)
    )


def comovement_clusters(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Cluster companies within each industry by return correlation."""
    return correlation.find_comovement_clusters(
        _read_return_series(spark, data_dir, year), read_profiles(spark, data_dir)
    )


def approx_correlated_pairs(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find symbol pairs with highly correlated returns across all industries, using an approximate search."""
    return correlation.find_correlated_pairs(_read_return_series(spark, data_dir, year))


def market_factor_loadings(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each symbol's loading on the first principal component of returns."""
    return correlation.compute_factor_loadings(
        _read_return_series(spark, data_dir, year)
    )


def approx_monthly_distincts(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Estimate distinct symbols and pulls per bronze table, by month and overall, and save the sketches for reuse."""
    monthly_sketches = sketches.monthly_sketches(read_bronze(spark, data_dir))
    saved_sketches = (database or Database.scratch(spark)).save(
        sketches.MONTHLY_SKETCHES, monthly_sketches
    )
    return sketches.estimate_by_period(
        saved_sketches, expr("explode(array(month, 'all'))")
    )


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily volume per point-in-time sector and month."""
    return sketches.estimate_volume_quantiles(read_fact(spark, data_dir, ["sector"]))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent symbols (heavy hitters) in each bronze table."""
    return sketches.find_heavy_hitter_symbols(read_bronze(spark, data_dir))


def _read_prices_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_prices(spark, data_dir), read_table(spark, data_dir, "trading_days")


def _read_valid_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.get_valid_closes(*_read_prices_and_calendar(spark, data_dir))


def _read_return_series(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return correlation.build_return_series(
        *_read_prices_and_calendar(spark, data_dir), year
    )
