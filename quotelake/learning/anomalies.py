"""Compute an anomaly score for each bar relative to its symbol's baseline.

Each bar gets a few signals that are near zero for clean data and unaffected by stock splits. A symbol's baseline for
each signal is its median magnitude, which is robust to outliers, shrunk towards the market median when the history is
short. A bar's score is its largest signal as a multiple of the baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    log,
)

from quotelake.analytics.returns import symbol_date_window
from quotelake.analytics.splits import clamped_close
from quotelake.models.prices import PRICE_COLUMNS
from quotelake.sources.scratch import materialize

ANOMALY_THRESHOLD = 20.0
MAX_SCORE = 1000.0

# Lower bound for each signal that has a learned baseline.
_MIN_BASELINES = {"intraday_move": 0.002, "range": 0.002, "turnover": 0.05}
# Weight of the market baseline, as an equivalent number of the symbol's own bars.
_MARKET_WEIGHT = 10
_MIN_SECTOR_BARS = 5
_MAX_SECTOR_MOVE = 0.2

_SCORE_EXPRS = {
    "intraday_move": "abs(intraday_move - coalesce(sector_move, 0)) / normal_intraday_move",
    "close_spike": "spike / normal_intraday_move",
    "wide_range": "range / normal_range",
    # Clean bars have zero disorder, so a tenth of the baseline daily range is enough to reach the threshold.
    "prices_out_of_order": f"least(10 * disorder / normal_range, 2) * {ANOMALY_THRESHOLD}D",
    "unusual_volume": "turnover / normal_turnover",
}


def compute_bar_signals(fact: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Compute each bar's anomaly signals as differences of natural logarithms:

    * ``intraday_move``: the change from open to close;
    * ``spike``: how far the close is above or below both the previous and the next close;
    * ``range``: the spread between the lowest and highest OHLC price;
    * ``disorder``: how far the high and low are from bounding the other prices;
    * ``turnover``: the deviation of the traded value from the symbol's median.

    ``defect`` names the rule-based check that the bar fails, if any.
    """
    calendar = trading_days.selectExpr(
        "trade_date as price_date", "true as is_trading_day"
    )
    log_bars = fact.withColumns(
        {
            **{
                price.removesuffix("_price"): expr(f"ln(double({price}))")
                for price in PRICE_COLUMNS
            },
            "traded": log(clamped_close() * col("volume")),
        }
    ).withColumns(
        {
            "before": lag("close").over(symbol_date_window()),
            "after": lead("close").over(symbol_date_window()),
            "usually_traded": F.median("traded").over(Window.partitionBy("symbol")),
        }
    )
    defect_sql = f"""
        case when least({", ".join(PRICE_COLUMNS)}) <= 0 or volume < 0 then 'impossible_value'
             when close_price is null then 'missing_close' when is_trading_day is null then 'not_trading_day' end"""
    return log_bars.join(calendar, "price_date", "left").selectExpr(
        "symbol",
        "price_date",
        "sector",
        "close_price",
        "volume",
        "close - open as intraday_move",
        "if((close - before) * (close - after) > 0, least(abs(close - before), abs(close - after)), 0) as spike",
        "greatest(open, high, low, close) - least(open, high, low, close) as range",
        "greatest(greatest(open, low, close) - high, low - least(open, high, close), 0) as disorder",
        "abs(traded - usually_traded) as turnover",
        f"{defect_sql} as defect",
    )


def score_bars(
    fact: DataFrame, trading_days: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each bar's ``anomaly_score``, its highest-scoring ``reason``, and whether it reaches ``threshold``.

    Intraday moves are scored relative to the sector's move on the same day, so sector-wide moves are not penalised.
    """
    signals = materialize(compute_bar_signals(fact, trading_days))
    candidates = ", ".join(
        f"struct(least(coalesce({score}, 0), {MAX_SCORE}D) as anomaly_score, '{reason}' as reason)"
        for reason, score in _SCORE_EXPRS.items()
    )
    worst_sql = f"if(defect is null, greatest({candidates}), struct({MAX_SCORE}D as anomaly_score, defect as reason))"
    return (
        signals.join(_compute_sector_moves(signals), ["sector", "price_date"], "left")
        .withColumns(_compute_baselines(signals))
        .withColumn("worst", expr(worst_sql))
        .select("symbol", "price_date", "sector", "close_price", "volume", "worst.*")
        .withColumn("is_anomaly", col("anomaly_score") >= threshold)
    )


def _compute_sector_moves(signals: DataFrame) -> DataFrame:
    """Return the mean clipped intraday move per sector and day, or 0 if there are too few bars."""
    clipped_sql = (
        f"greatest(least(intraday_move, {_MAX_SECTOR_MOVE}), -{_MAX_SECTOR_MOVE})"
    )
    moves = signals.filter("intraday_move is not null").groupBy("sector", "price_date")
    return moves.agg(
        expr(
            f"if(count(*) >= {_MIN_SECTOR_BARS}, avg({clipped_sql}), 0) as sector_move"
        )
    )


def _compute_baselines(signals: DataFrame) -> dict[str, Column]:
    market = signals.select(
        *(approx_percentile(F.abs(name), 0.5).alias(name) for name in _MIN_BASELINES)
    ).first()
    by_symbol = Window.partitionBy("symbol")
    baselines = {}
    for name, min_baseline in _MIN_BASELINES.items():
        # Round to two significant digits; beyond that, the approximate median depends on row order.
        market_median = float(f"{market[name] or min_baseline:.2g}")
        n_bars = count(name).over(by_symbol)
        median = coalesce(F.median(F.abs(name)).over(by_symbol), lit(0))
        blended = (n_bars * median + _MARKET_WEIGHT * market_median) / (
            n_bars + _MARKET_WEIGHT
        )
        baselines[f"normal_{name}"] = greatest(blended, lit(min_baseline))
    return baselines
