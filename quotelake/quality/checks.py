"""Declarative data quality checks for any table, batched to avoid running one query per check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from quotelake.operators.relational import union_all

ROW_LEVEL_KINDS = ("not_null", "accepted_values", "between")


@dataclass(frozen=True)
class Check:
    """A data quality rule for a table. What counts as a failure depends on ``kind``:

    * ``not_null``: rows with a null value;
    * ``accepted_values``: rows with a value that is not in ``accepted``;
    * ``between``: rows with a value outside the inclusive range from ``low`` to ``high``;
    * ``unique``: key values that occur more than once, ignoring nulls for single-column keys;
    * ``row_count``: 1 if the row count is outside the range.

    Nulls pass ``accepted_values`` and ``between``. Omitting a bound leaves that side of the range unbounded.
    """

    kind: str
    columns: tuple[str, ...] = ()
    severity: str = "error"
    low: float | None = None
    high: float | None = None
    accepted: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return (
            "unique_combination"
            if self.kind == "unique" and len(self.columns) > 1
            else self.kind
        )

    @property
    def column_name(self) -> str:
        return ",".join(self.columns) or "*"

    def fits(self, schema: StructType) -> bool:
        """Return whether the kind is supported and its columns exist in ``schema`` with the required count and type."""
        if self.kind == "row_count":
            return True
        column_types = {field.name: field.dataType for field in schema.fields}
        if not self.columns or not set(self.columns) <= set(column_types):
            return False
        if self.kind == "unique":
            return True
        required_types = {
            "not_null": object,
            "accepted_values": StringType,
            "between": NumericType,
        }
        return (
            self.kind in required_types
            and len(self.columns) == 1
            and isinstance(column_types[self.columns[0]], required_types[self.kind])
        )

    def fails(self) -> Column:
        """Return a predicate that matches failing rows. Only valid for kinds in ``ROW_LEVEL_KINDS``."""
        value = col(self.columns[0])
        if self.kind == "not_null":
            return value.isNull()
        if self.kind == "accepted_values":
            return value.isNotNull() & ~value.isin(*self.accepted)
        return self.is_out_of_range(value)

    def is_out_of_range(self, value: Column) -> Column:
        return coalesce((value < lit(self.low)) | (value > lit(self.high)), lit(False))


def count_failures(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Return the ``failures`` count for each check, using its key in ``checks`` as the ``check_id``.

    Each unique key requires one aggregation. All other checks are computed as part of the first aggregation.
    """
    checks_by_key: dict[tuple[str, ...], dict[int, Check]] = {}
    for check_id, check in checks.items():
        if check.kind == "unique":
            checks_by_key.setdefault(check.columns, {})[check_id] = check
    first_pass_checks = checks_by_key.setdefault(next(iter(checks_by_key), ()), {})
    first_pass_checks.update(
        (check_id, check)
        for check_id, check in checks.items()
        if check.kind != "unique"
    )
    return union_all(
        _count_failures_single_pass(df, keys, group)
        for keys, group in checks_by_key.items()
    )


def get_check_status(failures: str = "failures", severity: str = "severity") -> Column:
    """Return ``pass`` if there are no failures, otherwise the check's severity."""
    return expr(f"if({failures} = 0, 'pass', {severity})")


def get_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per row-level check it fails, with the check details and the invalid value."""
    row_checks = [check for check in checks if check.kind in ROW_LEVEL_KINDS]
    violations = []
    for check in row_checks:
        quoted_column = f"`{check.columns[0]}`"
        violation_sql = f"""struct(
            '{check.name}' as check_name, '{check.column_name}' as column_name, '{check.severity}' as severity,
            string({quoted_column if check.kind == "accepted_values" else "null"}) as bad_text,
            try_cast({quoted_column if check.kind == "between" else "null"} as decimal(38,9)) as bad_number)"""
        violations.append(when(check.fails(), expr(violation_sql)))
    failing_rows = df.withColumn("_finding", explode(array(*violations))).filter(
        "_finding is not null"
    )
    return failing_rows.select(*df.columns, "_finding.*")


def _count_failures_single_pass(
    df: DataFrame, keys: tuple[str, ...], checks: Mapping[int, Check]
) -> DataFrame:
    group_aggs = [count("*").alias("_rows")]
    total_aggs = []
    for index, check in enumerate(checks.values()):
        alias = f"_failures_{index}"
        if check.kind == "unique":
            null_filter = f"`{keys[0]}` is not null" if len(keys) == 1 else "true"
            total_aggs.append(expr(f"count_if(_rows > 1 and {null_filter}) as {alias}"))
        elif check.kind == "row_count":
            total_aggs.append(
                check.is_out_of_range(expr("coalesce(sum(_rows), 0)"))
                .cast("bigint")
                .alias(alias)
            )
        else:
            group_aggs.append(count_if(check.fails()).alias(alias))
            total_aggs.append(expr(f"coalesce(sum({alias}), 0) as {alias}"))
    stack_args = ", ".join(
        f"{check_id}L, _failures_{index}" for index, check_id in enumerate(checks)
    )
    summary = df.groupBy(*dict.fromkeys(keys)).agg(*group_aggs).agg(*total_aggs)
    return summary.selectExpr(
        f"stack({len(checks)}, {stack_args}) as (check_id, failures)"
    )
