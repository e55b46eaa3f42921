"""User-defined data quality checks, configured as table rows rather than in code."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import isnull, lit, when

from quotelake.operators.relational import union_all
from quotelake.quality.checks import Check, count_failures, get_check_status
from quotelake.sources.tables import Table

RULE_REPORT = Table("rule_report", "rule_id bigint, failures bigint, status string")


def run_rules(rules: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate each rule and return its failure count and status.

    A rule that is incompatible with its model is marked ``invalid`` and does not block other rules. Rules are
    hand-written configuration, so they are collected to the driver and run as aggregates in a few shared queries.
    """
    checks_by_model: dict[str, dict[int, Check]] = {}
    for rule in rules.collect():
        check = _rule_to_check(rule)
        if rule.model in models and check.fits(models[rule.model].schema):
            checks_by_model.setdefault(rule.model, {})[rule.rule_id] = check

    rule_severities = rules.selectExpr(
        "rule_id", "if(severity = 'warn', 'warn', 'error') as severity"
    )
    if checks_by_model:
        failure_counts = union_all(
            count_failures(models[model_name], checks)
            for model_name, checks in checks_by_model.items()
        )
        report = rule_severities.join(
            failure_counts.withColumnRenamed("check_id", "rule_id"), "rule_id", "left"
        )
    else:
        report = rule_severities.withColumn("failures", lit(None).cast("bigint"))
    status = when(isnull("failures"), "invalid").otherwise(get_check_status())
    return report.select("rule_id", "failures", status.alias("status"))


def _rule_to_check(rule: Row) -> Check:
    low, high = rule.bounds or (None, None)
    accepted_values = tuple(value for value in rule.accepted or () if value is not None)
    return Check(
        rule.kind,
        tuple(rule.column_names or ()),
        low=low,
        high=high,
        accepted=accepted_values,
    )
