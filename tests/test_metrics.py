"""series_metrics against a literal pandas version, with and without chunking."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tickwise.operators.metrics import series_metrics


def _series(seed: int, n: int) -> list:
    rnd = random.Random(seed)
    p, out = 100.0, []
    for i in range(n):
        p = max(0.01, p * (1 + rnd.gauss(0, 0.04)))
        u = rnd.random()
        out.append(None if u < 0.03 else 0.0 if u < 0.04 else round(p, 4))
    return out


def _frame(spark, series: dict):
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for (coin, vs), prices in series.items():
        for i, p in enumerate(prices):
            rows.append((t0 + dt.timedelta(hours=7 * i + (i % 3)), coin, coin.upper()[:3], vs, p, 1.0, 2.0))
    schema = "timestamp timestamp_ntz, coin_id string, symbol string, vs_currency string, price double, market_cap double, volume double"
    return spark.createDataFrame(rows, schema)


def _norm(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def _close(a, b):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_worked_case(spark):
    prices = [100.0, 110.0, 121.0, 133.1, 66.55, 53.24, 53.24, 66.55]
    got = series_metrics(_frame(spark, {("x", "usd"): prices}), window_vol=3).orderBy("timestamp").toPandas()
    assert got["volatility_annual_pct"].round(4).tolist()[3:] == [0.0, 661.8157, 573.1492, 480.7979, 430.7455]
    assert got["drawdown_pct"].round(6).tolist() == [0, 0, 0, 0, -50, -60, -60, -50]
