"""Built-in data quality checks that run on the four models in every build."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quotelake.models.tables import (
    DIM_COMPANY,
    FCT_DAILY_PRICES,
    STG_DAILY_PRICES,
    STG_OVERVIEW,
)
from quotelake.operators.relational import union_all
from quotelake.quality.checks import (
    Check,
    count_failures,
    get_failing_rows,
    get_check_status,
)
from quotelake.sources.tables import Table

# Expected exchanges and value ranges. Anything else is reported as a warning.
KNOWN_EXCHANGES = ("NYSE", "NASDAQ", "BATS", "AMEX")
MAX_CLOSE = 100_000
MAX_VOLUME = 10**10
MAX_MARKET_CAP = 10**13

_BAR_CHECKS = [
    *(
        Check("not_null", (column,))
        for column in ("symbol", "price_date", "close_price")
    ),
    Check("unique", ("symbol", "price_date")),
]
MODEL_CHECKS = {
    STG_OVERVIEW.name: [
        *(
            Check("not_null", (column,))
            for column in ("ticker", "company_name", "sector", "exchange", "market_cap")
        ),
        Check("unique", ("ticker",)),
        Check("accepted_values", ("exchange",), "warn", accepted=KNOWN_EXCHANGES),
    ],
    STG_DAILY_PRICES.name: _BAR_CHECKS,
    DIM_COMPANY.name: [
        Check("not_null", ("ticker",)),
        Check("between", ("market_cap",), "warn", low=0, high=MAX_MARKET_CAP),
    ],
    FCT_DAILY_PRICES.name: [
        *_BAR_CHECKS,
        Check("between", ("close_price",), "warn", low=0, high=MAX_CLOSE),
        Check("between", ("volume",), "warn", low=0, high=MAX_VOLUME),
        Check("row_count", low=1),
    ],
}

CHECK_REPORT = Table(
    "check_report",
    "model string, check_name string, column_name string, severity string, failures bigint, status string",
)

# SQL expressions that identify each model's rows in the audit table: (symbol, price_date, valid_from).
_ROW_IDENTITY = {
    STG_OVERVIEW.name: ("ticker", "null", "null"),
    STG_DAILY_PRICES.name: ("symbol", "price_date", "null"),
    DIM_COMPANY.name: ("ticker", "null", "dbt_valid_from"),
    FCT_DAILY_PRICES.name: ("symbol", "price_date", "null"),
}


def check_model(model_name: str, df: DataFrame) -> DataFrame:
    """Run a model's checks and return one report row per check."""
    checks = MODEL_CHECKS[model_name]
    label_structs = ", ".join(
        f"struct('{check.name}' as check_name, '{check.column_name}' as column_name, '{check.severity}' as severity)"
        for check in checks
    )
    failure_counts = count_failures(df, dict(enumerate(checks)))
    labelled_counts = failure_counts.selectExpr(
        f"'{model_name}' as model",
        f"array({label_structs})[int(check_id)] as label",
        "failures",
    )
    return labelled_counts.select(
        "model",
        "label.*",
        "failures",
        get_check_status(severity="label.severity").alias("status"),
    )


def check_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the combined check report for ``models``. A failed check does not block the others."""
    return union_all(check_model(model_name, df) for model_name, df in models.items())


def rows_behind_failures(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one audit row per model row and failed row-level check."""
    audit_dfs = []
    for model_name, df in models.items():
        symbol, price_date, valid_from = _ROW_IDENTITY[model_name]
        audit_df = get_failing_rows(df, MODEL_CHECKS[model_name]).selectExpr(
            f"'{model_name}' as model",
            "check_name",
            "column_name",
            "severity",
            f"{symbol} as symbol",
            f"cast({price_date} as date) as price_date",
            f"cast({valid_from} as timestamp_ntz) as valid_from",
            "bad_text",
            "bad_number",
        )
        audit_dfs.append(audit_df)
    return union_all(audit_dfs)
