"""Streaming queries run to completion over a folder of landing tables.

Each function starts the streaming job over the table's landing files with
an ``availableNow`` trigger, waits until every file is processed and returns
the stored result table. Outputs and checkpoints go to a fresh folder under
the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise import session as S
from tickwise.sources import tables
from tickwise.streaming import jobs


def _files(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}*.parquet"


def _run(spark: SparkSession, name: str, start) -> str:
    out = S.output_dir(spark, name)
    q = start(out, f"{out}/_checkpoint")
    q.awaitTermination()
    return out


def stream_response_ingest(spark: SparkSession, root: str) -> DataFrame:
    tracked = tables.tracked_assets(spark, root)
    out = _run(spark, "stream_response_ingest", lambda o, c: jobs.response_ingest(
        spark, _files(root, "chart_responses"), tracked, o, c))
    return jobs.read_ingested(spark, out, "rows")


def stream_history_upsert(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, "stream_history_upsert", lambda o, c: jobs.history_upsert(spark, _files(root, "market_history"), o, c))
    return jobs.read_current(spark, out)


def stream_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, "stream_latest_snapshot", lambda o, c: jobs.latest_snapshot(
        spark, _files(root, "market_history"), o, c))
    return jobs.read_snapshot(spark, out)


def stream_daily_ohlc(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, "stream_daily_ohlc", lambda o, c: jobs.daily_ohlc(spark, _files(root, "market_history"), o, c))
    return jobs.read_ohlc(spark, out)


def stream_momentum_alerts(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, "stream_momentum_alerts", lambda o, c: jobs.momentum_alerts(
        spark, _files(root, "market_history"), o, c))
    return jobs.read_alerts(spark, out)


def stream_fetch_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, "stream_fetch_failure_counts", lambda o, c: jobs.fetch_failure_counts(
        spark, _files(root, "chart_responses"), o, c))
    return jobs.read_failure_counts(spark, out)
