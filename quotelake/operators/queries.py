"""Queries that apply the generic operators to non-market data: orders and their line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.history import build_scd2_history
from quotelake.operators.latest import latest_per_key
from quotelake.operators.point_in_time import point_in_time_join
from quotelake.sources.inputs import read_table

_ORDER_STATE = ["o_orderstatus", "o_orderpriority"]


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most recent order."""
    orders = read_table(spark, data_dir, "orders").select(
        "o_custkey", "o_orderkey", "o_orderdate", *_ORDER_STATE
    )
    return latest_per_key(orders, ["o_custkey"], "o_orderdate", ["o_orderkey"])


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's order status and priority, treating each order as a snapshot."""
    orders = read_table(spark, data_dir, "orders")
    return build_scd2_history(
        orders, ["o_custkey"], "o_orderdate", _ORDER_STATE, ["o_orderkey"]
    )


def line_items_with_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line item to its customer's state as of the ship date."""
    order_customers = read_table(spark, data_dir, "orders").selectExpr(
        "o_orderkey as l_orderkey", "o_custkey"
    )
    line_items = (
        read_table(spark, data_dir, "lineitem")
        .selectExpr(
            "l_orderkey", "l_linenumber", "cast(l_shipdate as date) as ship_date"
        )
        .join(order_customers, "l_orderkey", "left")
    )
    history = customer_order_history(spark, data_dir).drop("is_current")
    return point_in_time_join(line_items, history, ["o_custkey"], "ship_date")
