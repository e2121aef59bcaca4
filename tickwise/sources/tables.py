"""Readers for the four landing tables.

Each table is read with a declared schema, so a job never infers types at
run time, and only the columns an operator selects reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COINS = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("delisted_at", T.TimestampType()),
    T.StructField("max_supply", T.DoubleType()),
])

TRACKED_ASSETS = T.StructType([
    T.StructField("track_id", T.LongType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("history_days", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

CHART_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("track_id", T.LongType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("days", T.IntegerType()),
    T.StructField("interval", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

MARKET_HISTORY = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SCHEMAS = {
    "coins": COINS,
    "tracked_assets": TRACKED_ASSETS,
    "chart_responses": CHART_RESPONSES,
    "market_history": MARKET_HISTORY,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing table from a folder of ``<name>.parquet`` datasets."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def market_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_history")


def chart_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chart_responses")


def tracked_assets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_assets")


def coins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "coins")


def register_views(spark: SparkSession, root: str) -> None:
    """Register the landing tables as temporary views for ``spark.sql``."""
    for name in SCHEMAS:
        read_table(spark, root, name).createOrReplaceTempView(name)
