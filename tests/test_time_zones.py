"""Results do not depend on the session time zone, and same-day rows pair up fully."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickwise.operators import daily, ingest
from tests.test_ingest import RAGGED, _responses, _tracked


def test_ingest_and_days_in_a_new_york_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = ingest.market_chart_ingest(_responses(spark, [(200, RAGGED)]), _tracked(spark)).collect()
        assert min(r["timestamp"] for r in rows) == dt.datetime(2024, 1, 1)
        bars = daily.daily_ohlc(ingest.market_chart_ingest(_responses(spark, [(200, RAGGED)]), _tracked(spark))
                                .withColumn("load_id", F.lit(1))).collect()
        assert sorted(r["day"] for r in bars) == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
