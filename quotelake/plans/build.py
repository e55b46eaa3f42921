"""Full warehouse build: write the four models in dependency order, skipping models downstream of failed checks."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.models import companies, tables
from quotelake.models.fact import join_prices_to_dimension
from quotelake.models.prices import stage_prices_with_rejects
from quotelake.models.screening import get_rejected_rows
from quotelake.models.tables import (
    DIM_COMPANY,
    FCT_DAILY_PRICES,
    MODELS,
    STG_DAILY_PRICES,
    STG_OVERVIEW,
)
from quotelake.quality.suite import CHECK_REPORT, check_model
from quotelake.session import run_concurrently, run_once, create_report_df
from quotelake.sources.database import Database, PendingWrite
from quotelake.sources.inputs import Bronze
from quotelake.sources.scratch import materialize
from quotelake.sources.tables import Table

BUILD_RUNS = Table(
    "build_runs",
    "run int, model string, action string, status string, row_count bigint, error_checks int, warn_checks int",
)

# Markers for whether an upstream model was updated without the fact, and whether the last build used lenient casting.
FACT_STALE = "fact_behind"
_LENIENT = "lenient"
_FACT_DEPENDENCIES = (STG_DAILY_PRICES, DIM_COMPANY)


@dataclass(frozen=True)
class ModelResult:
    """A model's action (``built``, ``reused``, ``skipped`` or ``excluded``) and check results for one run."""

    model: str
    action: str
    status: str = "skipped"
    row_count: int | None = None
    error_checks: int | None = None
    warn_checks: int | None = None
    checks: list[dict] = field(default_factory=list, repr=False)


def write_profiles(target: Database, pulls: DataFrame) -> list[PendingWrite]:
    """Write ``stg_overview`` and its quarantine table from materialized pulls."""
    return _write_all(
        target,
        {
            STG_OVERVIEW: companies.get_latest_profiles(pulls),
            tables.STG_OVERVIEW_QUARANTINE: get_rejected_rows(
                pulls, tables.STG_OVERVIEW_QUARANTINE
            ).distinct(),
        },
    )


def write_dimension(target: Database, pulls: DataFrame) -> list[PendingWrite]:
    """Write the company dimension, its source snapshots and its quarantine table from materialized pulls."""
    snapshots = companies.get_company_snapshots(pulls)
    quarantine = tables.DIM_COMPANY_QUARANTINE
    return _write_all(
        target,
        {
            DIM_COMPANY: companies.build_company_scd2(snapshots),
            tables.COMPANY_PULLS: snapshots,
            quarantine: get_rejected_rows(
                companies.require_pull_time(pulls), quarantine
            ).distinct(),
        },
    )


def write_prices(target: Database, bronze_prices: DataFrame) -> list[PendingWrite]:
    """Write ``stg_daily_prices`` and its quarantine table in a single pass over the payloads."""
    quarantine = tables.STG_DAILY_PRICES_QUARANTINE
    destination = expr(
        f"if(reason is null, '{STG_DAILY_PRICES.name}', '{quarantine.name}')"
    )
    validated = stage_prices_with_rejects(bronze_prices, is_lenient(target))
    return target.write_routed([STG_DAILY_PRICES, quarantine], validated, destination)


def write_fact(target: Database) -> list[PendingWrite]:
    """Write ``fct_daily_prices`` from its stored upstream models."""
    fact = join_prices_to_dimension(
        *map(target.read, _FACT_DEPENDENCIES), bucket=target.bucket_of(FCT_DAILY_PRICES)
    )
    return [target.write(FCT_DAILY_PRICES, fact, grouped=True)]


def build_warehouse(
    bronze: Bronze,
    target: Database,
    exclude: Collection[str] = (),
    warnings_as_errors: bool = False,
    resume: bool = False,
    lenient: bool = False,
) -> dict[str, ModelResult]:
    """Build, publish and check the models, and record the run in ``build_runs`` and ``check_report``.

    A model that fails its checks stays published, but any error skips its downstream models. An excluded model is
    left unchanged, and downstream models read its stored data. With ``resume``, models completed by the previous build
    are rechecked but not rebuilt; models from older builds are never reused. With ``lenient``, unparseable numbers
    become null; resumed builds and later incremental updates inherit this setting.
    """
    if unknown := set(exclude) - set(MODELS):
        raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
    run_id = target.mark("run") + 1
    first_run_id = target.mark("first_run", run_id) if resume else run_id
    lenient_flag = target.mark(_LENIENT, int(lenient)) if resume else int(lenient)
    target.publish(
        marks={"run": run_id, "first_run": first_run_id, _LENIENT: lenient_flag}
    )

    def run_model(
        table: Table, write_fn: Callable[[], list[PendingWrite]]
    ) -> ModelResult:
        if table.name in exclude:
            return ModelResult(table.name, "excluded")
        is_built = target.mark(_build_marker_name(table)) >= first_run_id
        markers = {_build_marker_name(table): run_id}
        if table is FCT_DAILY_PRICES:
            is_built, markers[FACT_STALE] = is_built and is_fact_current(target), 0
        if not is_built:
            target.publish(*map(target.replacing, write_fn()), marks=markers)
        return _run_model_checks(
            target, table, "reused" if is_built else "built", warnings_as_errors
        )

    get_pulls = run_once(
        lambda: materialize(
            companies.parse_overview_pulls(bronze.overview, lenient=is_lenient(target))
        )
    )
    upstream_results = run_concurrently(
        target.spark,
        partial(run_model, STG_OVERVIEW, lambda: write_profiles(target, get_pulls())),
        partial(
            run_model,
            STG_DAILY_PRICES,
            lambda: write_prices(target, bronze.time_series_daily),
        ),
        partial(run_model, DIM_COMPANY, lambda: write_dimension(target, get_pulls())),
    )
    results = {result.model: result for result in upstream_results}
    if any(
        results[parent.name].status == "error" or not target.has(parent)
        for parent in _FACT_DEPENDENCIES
    ):
        results[FCT_DAILY_PRICES.name] = ModelResult(FCT_DAILY_PRICES.name, "skipped")
    else:
        results[FCT_DAILY_PRICES.name] = run_model(
            FCT_DAILY_PRICES, lambda: write_fact(target)
        )
    _record_run(target, run_id, results.values())
    return results


def is_fact_current(target: Database) -> bool:
    """Return whether the fact table is up to date with its upstream models."""
    fact_run_id = target.mark(_build_marker_name(FCT_DAILY_PRICES))
    return not target.mark(FACT_STALE) and all(
        target.mark(_build_marker_name(model)) <= fact_run_id
        for model in _FACT_DEPENDENCIES
    )


def is_lenient(target: Database) -> bool:
    """Return whether the stored models were built in lenient mode, which casts unparseable numbers to null."""
    return bool(target.mark(_LENIENT))


def _build_marker_name(model: Table) -> str:
    """Return the name of the marker that records which run last built ``model``."""
    return f"build:{model.name}"


def _write_all(
    target: Database, dfs_by_table: dict[Table, DataFrame]
) -> list[PendingWrite]:
    return run_concurrently(
        target.spark,
        *(partial(target.write, table, df) for table, df in dfs_by_table.items()),
    )


def _run_model_checks(
    target: Database, table: Table, action: str, warnings_as_errors: bool
) -> ModelResult:
    df = target.read(table)
    report = check_model(table.name, df)
    if warnings_as_errors:
        report = report.replace("warn", "error", ["severity", "status"])
    check_rows, row_count = run_concurrently(target.spark, report.collect, df.count)
    error_count, warn_count = (
        sum(row.status == status for row in check_rows) for status in ("error", "warn")
    )
    status = "error" if error_count else "warn" if warn_count else "pass"
    return ModelResult(
        table.name,
        action,
        status,
        row_count,
        error_count,
        warn_count,
        [row.asDict() for row in check_rows],
    )


def _record_run(
    target: Database, run_id: int, results: Collection[ModelResult]
) -> None:
    summary_rows = ({"run": run_id, **asdict(result)} for result in results)
    check_rows = (row for result in results for row in result.checks)
    runs_write, report_write = _write_all(
        target,
        {
            BUILD_RUNS: create_report_df(
                target.spark, summary_rows, BUILD_RUNS.schema
            ).coalesce(1),
            CHECK_REPORT: create_report_df(
                target.spark, check_rows, CHECK_REPORT.schema
            ).coalesce(1),
        },
    )
    target.publish(runs_write, target.replacing(report_write))
