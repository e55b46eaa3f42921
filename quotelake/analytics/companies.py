"""Company history reports: attribute changes, market cap rankings and ticker identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from quotelake.models.companies import (
    ATTRIBUTES,
    deduplicate_company_snapshots,
    get_symbol_ticker_pairs,
)
from quotelake.operators.components import with_component
from quotelake.operators.history import number_versions
from quotelake.operators.ordered import with_previous, with_running_total
from quotelake.operators.relational import join_null_safe, with_group_totals
from quotelake.sources.scratch import materialize

CLASSIFICATION_COLUMNS = ["sector", "industry", "exchange"]


def build_change_log(snapshots: DataFrame) -> DataFrame:
    """Return one row per attribute changed since a ticker's previous version, with old and new values as strings.

    Comparing consecutive snapshots yields the same changes as comparing versions, so the SCD2 dimension is not built.
    """
    stack_args = ", ".join(
        f"'{name}', string(previous.{name}), string({name})" for name in ATTRIBUTES
    )
    unpivot_expr = (
        f"stack({len(ATTRIBUTES)}, {stack_args}) as (attribute, old_value, new_value)"
    )
    return (
        with_previous(
            deduplicate_company_snapshots(snapshots),
            ["ticker"],
            "pulled_at",
            ATTRIBUTES,
        )
        .filter("previous is not null")
        .selectExpr("ticker", "pulled_at as changed_at", unpivot_expr)
        .filter("old_value is distinct from new_value")
    )


def build_classification_history(dimension: DataFrame) -> DataFrame:
    """Merge consecutive versions of a ticker that have the same sector, industry and exchange."""
    return (
        number_versions(dimension, ["ticker"], "dbt_valid_from", CLASSIFICATION_COLUMNS)
        .groupBy("ticker", *CLASSIFICATION_COLUMNS, "version_id")
        .agg(
            expr("min(dbt_valid_from) as valid_from"),
            expr("max_by(dbt_valid_to, dbt_valid_from) as valid_to"),
            expr("any(is_current) as is_current"),
            expr("count(*) as versions"),
            expr("min(market_cap) as min_market_cap"),
            expr("max(market_cap) as max_market_cap"),
        )
        .drop("version_id")
    )


def build_month_end_snapshots(dimension: DataFrame, year: int) -> DataFrame:
    """Return company snapshots as of each month end in ``year``, ranked by market cap within each sector."""
    first_month = f"greatest(trunc(cast(dbt_valid_from as date), 'month'), make_date({year}, 1, 1))"
    last_month = f"least(add_months(trunc(cast(dbt_valid_to as date), 'month'), -1), make_date({year}, 12, 1))"
    month_expr = (
        f"explode(sequence({first_month}, {last_month}, interval 1 month)) as month"
    )
    month_end_versions = dimension.filter(f"{first_month} <= {last_month}")
    company_columns = [
        "ticker",
        "company_name",
        "sector",
        "exchange",
        "currency",
        "market_cap",
    ]
    snapshots = materialize(month_end_versions.selectExpr(month_expr, *company_columns))

    keys = ["month", "sector"]
    cap_counts = (
        snapshots.filter("market_cap is not null")
        .groupBy(*keys, "market_cap")
        .agg(count("*").alias("tied"))
    )
    ranks = with_running_total(cap_counts, keys, [desc("market_cap")], col("tied"))
    ranks = ranks.selectExpr(
        *keys, "market_cap", "running_total - tied + 1 as cap_rank"
    )
    return join_null_safe(snapshots, ranks, [*keys, "market_cap"], "left")


def resolve_ticker_identities(pulls: DataFrame) -> DataFrame:
    """Group requested symbols and reported tickers into connected components, e.g. to link tickers across renames."""
    edges = materialize(get_symbol_ticker_pairs(pulls))
    vertices = (
        edges.selectExpr(
            "explode(array(symbol, ticker)) as name",
            "struct(last_pull, ticker) as latest",
        )
        .filter("name is not null")
        .groupBy("name")
        .agg(F.max("latest").alias("latest"))
    )
    components = with_component(
        vertices, "name", edges.select("symbol", "ticker"), "group_id"
    )
    agg_exprs = expr("count(*) as group_size"), expr(
        "max(latest).ticker as current_ticker"
    )
    return with_group_totals(components, ["group_id"], *agg_exprs).drop("latest")
