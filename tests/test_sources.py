"""Landed payload files, numeric coercion and the JDBC round trip.

The payload files written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tickwise.operators.ingest import align
from tickwise.sources import payload


def _land(folder, vs, coin, body):
    d = os.path.join(folder, f"vs_currency={vs}", f"coin_id={coin}")
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, "chart.json"), "w") as f:
        f.write(body)


def test_scan_market_chart_prunes_and_trims(spark, scratch):
    day = 86_400_000
    base = 1704067200000
    doc = {k: [[base + i * day, 100.0 + i] for i in range(10)] for k in payload.LISTS}
    _land(scratch, "usd", "alpha", json.dumps(doc))
    _land(scratch, "usd", "beta", json.dumps(doc))
    _land(scratch, "eur", "alpha", json.dumps(doc))
    got = payload.scan_market_chart(spark, scratch, coin_ids=["alpha"], vs_currency="usd", days=3)
    rows = align(got.withColumn("response_id", F.lit(1)), ["response_id", "coin_id", "vs_currency"]).collect()
    assert sorted(r["timestamp"] for r in rows) == [dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 10)]


def test_scan_market_chart_fails_on_missing_list(spark, scratch):
    _land(scratch, "usd", "alpha", json.dumps({"prices": [[1, 2]], "market_caps": [[1, 2]]}))
    with pytest.raises(Exception):
        payload.scan_market_chart(spark, scratch).collect()


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("1.5",), ("x",), ("NaN",), (None,)], "v string")
    assert [r["v"] for r in payload.coerce_numeric(df, ["v"]).collect()] == [1.5, None, None, None]
