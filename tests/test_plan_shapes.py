"""Tests for the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quotelake.analytics import queries as analytics
from quotelake.models import queries as models
from quotelake.models.fact import build_all_models
from quotelake.operators.relational import with_group_totals
from quotelake.quality import queries as quality
from quotelake.quality.suite import check_models, rows_behind_failures
from quotelake.sources.inputs import read_bronze


@pytest.fixture
def final_plan(spark, capsys):
    """Return a function that executes a DataFrame and returns its final physical plan after AQE."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_prices_are_parsed_once_and_partially_deduplicated_before_single_shuffle(
    spark, data_dir, final_plan
):
    plan = final_plan(models.stg_daily_prices(spark, data_dir))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)", plan) == [
        ("symbol", "price_date")
    ]
    assert "row_number(), 1, Partial" in plan


def test_dimension_is_never_partitioned_by_ticker_alone(spark, data_dir, final_plan):
    plan = final_plan(models.dim_company_overview_scd2(spark, data_dir))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "hashpartitioning(ticker" in plan and not re.search(
        r"hashpartitioning\(ticker#\d+, \d+\)", plan
    )


def test_fact_plan_has_no_join_python_udf_or_single_partition(
    spark, data_dir, final_plan
):
    assert not re.search(
        "Join|Cartesian|Python|SinglePartition",
        final_plan(models.fct_daily_prices(spark, data_dir)),
    )


@pytest.mark.parametrize("audit", [check_models, rows_behind_failures])
def test_model_checks_explode_prices_once(spark, data_dir, final_plan, audit):
    assert (
        final_plan(audit(build_all_models(read_bronze(spark, data_dir)))).count(
            "Generate explode(series"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [analytics.sector_top_movers, analytics.monthly_price_bars, analytics.max_drawdown],
)
def test_per_symbol_steps_share_one_shuffle(spark, data_dir, final_plan, query):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(symbol#\d+, \d+\)",
                final_plan(query(spark, data_dir)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.source_freshness,
        quality.ingest_stamp_parse,
        analytics.approx_heavy_symbols,
    ],
)
def test_timestamp_and_symbol_reports_prune_payload_column(
    spark, data_dir, final_plan, query
):
    assert "raw_json" not in final_plan(query(spark, data_dir))


def test_group_totals_use_skew_join_when_broadcast_is_disabled(spark, final_plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = session.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, id, 1) as key"
    )
    assert "skew=true" in final_plan(with_group_totals(skewed_df, ["key"], F.sum("id")))
