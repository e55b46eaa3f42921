"""Read the input tables from a folder of Parquet files using explicit schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

OVERVIEW = "overview"
TIME_SERIES_DAILY = "time_series_daily"
BRONZE_NAMES = (OVERVIEW, TIME_SERIES_DAILY)

BRONZE_SCHEMA = (
    "ingested_at string, source string, function string, symbol string, raw_json string"
)
SCHEMAS = {
    "bronze_overview": BRONZE_SCHEMA,
    "bronze_time_series_daily": BRONZE_SCHEMA,
    "raw_files": "path string, modified_at timestamp_ntz, content string",
    "api_responses": (
        "request_id bigint, account_id bigint, requested_at timestamp_ntz, function string, symbol string, "
        "http_status int, body string"
    ),
    "watchlist": "symbol string, account_id bigint, added_on date, removed_on date",
    "trading_days": "trade_date date, closes_at timestamp_ntz",
    "check_rules": (
        "rule_id bigint, model string, kind string, column_names array<string>, "
        "bounds struct<min_value: double, max_value: double>, accepted array<string>, severity string"
    ),
}
# By default, a file stream ignores files more than a week older than the newest one it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "100000d"}


@dataclass(frozen=True)
class Bronze:
    """The two append-only tables of raw payloads: company profiles and daily price series."""

    overview: DataFrame
    time_series_daily: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Bronze:
        return Bronze(transform(self.overview), transform(self.time_series_daily))

    def union(self, other: Bronze) -> Bronze:
        return Bronze(
            self.overview.unionByName(other.overview),
            self.time_series_daily.unionByName(other.time_series_daily),
        )

    def stacked(self) -> DataFrame:
        """Union both tables, adding a ``table_name`` column that identifies each row's source."""
        return self.overview.select(lit(OVERVIEW).alias("table_name"), "*").unionByName(
            self.time_series_daily.select(
                lit(TIME_SERIES_DAILY).alias("table_name"), "*"
            )
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_payloads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioned for JSON parsing if needed; see :func:`use_all_cores`."""
    return use_all_cores(read_table(spark, data_dir, name))


def read_bronze(spark: SparkSession, data_dir: str) -> Bronze:
    """Read both bronze tables, for jobs that only need symbols and timestamps."""
    return Bronze(
        *(read_table(spark, data_dir, f"bronze_{name}") for name in BRONZE_NAMES)
    )


def read_bronze_payloads(spark: SparkSession, data_dir: str) -> Bronze:
    """Read both bronze tables, repartitioned for JSON parsing if needed."""
    return read_bronze(spark, data_dir).map(use_all_cores)


def use_all_cores(scan: DataFrame, splits_per_core: float = 0.75) -> DataFrame:
    """Repartition a file scan that has too few splits for the available cores. Large scans are returned unchanged.

    Compressed JSON is expensive to parse relative to its size on disk, so a small table is worth a shuffle.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if scan.rdd.getNumPartitions() < splits_per_core * parallelism
        else scan
    )
