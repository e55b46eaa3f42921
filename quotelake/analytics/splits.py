"""Detect stock splits in unadjusted bars and back-adjust earlier bars to the current share basis.

A split appears as an opening price that is a simple fraction or multiple of the previous close, with the new price
level persisting. This distinguishes it from a bad tick, which is transient, and from a news-driven move, which has no
particular ratio. Two more signals are used for confirmation: trading volume and the share count implied by market cap.
Both scale by the split ratio in a split and are not expected to do so otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    product,
)

from quotelake.analytics.returns import symbol_date_window
from quotelake.models.prices import PRICE_COLUMNS

# Tolerances are differences of natural logarithms, so 0.04 is about 4%.
_OVERNIGHT_TOLERANCE = 0.04
_DRIFT_PER_ROOT_DAY = 0.04
_SHIFT_TOLERANCE = 0.2
_MAX_OVERNIGHT_DAYS = 5
_EVIDENCE_WINDOW_BARS = 5


def clamped_close() -> Column:
    """Return the close as a double, clamped to the bar's low-high range to suppress bad ticks; null if not positive."""
    bounds = "if(high_price > 0, high_price, null), if(low_price > 0, low_price, null)"
    return expr(
        f"nullif(greatest(double(least(greatest(close_price, least({bounds})), greatest({bounds}))), 0), 0)"
    )


def with_split_ratio(fact: DataFrame) -> DataFrame:
    """Add ``split_ratio`` (new shares per old share), set on the first bar after each split and null elsewhere.

    An overnight price jump is sufficient unless both volume and share count contradict it. Across a gap in the data
    the price may have drifted, so both signals must confirm the split and only whole-number ratios are considered.
    """
    volume_agrees, shares_agree = (
        f"ln({shift}) / ln(ratio) > 0.5" for shift in ("volume_shift", "share_shift")
    )
    overnight_rule = f"""
        abs(ln(jump / ratio)) < {_OVERNIGHT_TOLERANCE} and ({volume_agrees} or {shares_agree}) is not false"""
    gap_rule = f"""
        abs(ln(jump / ratio)) < {_DRIFT_PER_ROOT_DAY} * sqrt(days_apart)
        and abs(ln(share_shift / ratio)) < {_SHIFT_TOLERANCE} and {volume_agrees}"""
    is_overnight = f"days_apart <= {_MAX_OVERNIGHT_DAYS}"
    is_persistent = f"abs(ln(level_shift * jump)) < {_SHIFT_TOLERANCE}"
    is_split = f"symbol is not null and {is_persistent} and if({is_overnight}, {overnight_rule}, {gap_rule})"
    ratio = f"if({is_overnight}, {_nearest_split_ratio_sql('jump', 0.5)}, {_nearest_split_ratio_sql('sqrt(jump * share_shift)', 1)})"
    return (
        _with_split_evidence(fact)
        .withColumn("ratio", expr(ratio))
        .selectExpr(*fact.columns, f"if({is_split}, ratio, null) as split_ratio")
    )


def adjust_for_splits(fact: DataFrame) -> DataFrame:
    """Back-adjust each bar, dividing prices and multiplying volume by the cumulative ratio of all later splits."""
    later_bars_window = _symbol_date_desc_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    factor = coalesce(product("split_ratio").over(later_bars_window), lit(1.0))
    bars = with_split_ratio(fact).withColumn("adjustment_factor", factor)
    return bars.selectExpr(
        "symbol",
        "price_date",
        "close_price",
        "volume",
        "split_ratio",
        "adjustment_factor",
        *(
            f"double({price}) / adjustment_factor as adjusted_{price.removesuffix('_price')}"
            for price in PRICE_COLUMNS
        ),
        "volume * adjustment_factor as adjusted_volume",
    )


def _with_split_evidence(fact: DataFrame) -> DataFrame:
    """Add the price ``jump`` from the previous bar, and the shifts in price level, volume and share count around it."""
    preceding_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    backfill_window = _symbol_date_desc_window().rowsBetween(
        Window.unboundedPreceding, 0
    )
    # The share count can only be derived from a market cap using a price from around the time the cap was reported.
    is_new_cap = f"""
        market_cap > 0 and datediff(price_date, cast(company_info_valid_from as date))
            between 0 and least(days_apart - 1, {_MAX_OVERNIGHT_DAYS})"""
    return (
        fact.withColumns(
            {
                "level": clamped_close(),
                "traded": expr("if(volume > 0, double(volume), null)"),
            }
        )
        .withColumns(
            {
                "last_level": last("level", ignorenulls=True).over(preceding_window),
                "days_apart": datediff(
                    "price_date", lag("price_date").over(symbol_date_window())
                ),
                **_lag_lead_arrays("level"),
                **_lag_lead_arrays("traded"),
            }
        )
        .withColumns(
            {
                "jump": expr(
                    "last_level / if(open_price > 0, double(open_price), level)"
                ),
                "shares": expr(f"if({is_new_cap}, market_cap / level, null)"),
            }
        )
        .withColumns(
            {
                "level_shift": _median_shift_ratio("level"),
                "volume_shift": _median_shift_ratio("traded"),
                "shares_before": last("shares", ignorenulls=True).over(
                    preceding_window
                ),
            }
        )
        .withColumn(
            "share_shift",
            last("shares", ignorenulls=True).over(backfill_window)
            / col("shares_before"),
        )
    )


def _symbol_date_desc_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy(desc("price_date"))


def _nearest_split_ratio_sql(estimate: str, step: float) -> str:
    """Build SQL rounding ``estimate`` to N:1 or 1:N, in increments of ``step`` below 3:1; null if it rounds to 1:1."""
    magnitude = f"greatest({estimate}, 1 / {estimate})"
    rounded = f"nullif(if({magnitude} >= 3, rint({magnitude}), rint({magnitude} / {step}) * {step}), 1)"
    return f"if({estimate} > 1, {rounded}, 1 / {rounded})"


def _lag_lead_arrays(column: str) -> dict[str, Column]:
    return {
        f"{column}_before": array(
            *(
                lag(column, n + 1).over(symbol_date_window())
                for n in range(_EVIDENCE_WINDOW_BARS)
            )
        ),
        f"{column}_after": array(
            *(
                lead(column, n).over(symbol_date_window())
                for n in range(_EVIDENCE_WINDOW_BARS)
            )
        ),
    }


def _median_shift_ratio(column: str) -> Column:
    """Return the after/before ratio of the :func:`_lag_lead_arrays` medians; null if the jump is within tolerance."""
    after, before = (f"array_compact({column}_{side})" for side in ("after", "before"))
    medians = (
        f"get(sort_array({values}), int(size({values}) / 2))"
        for values in (after, before)
    )
    return expr(f"if(abs(ln(jump)) > {_SHIFT_TOLERANCE}, {' / '.join(medians)}, null)")
