"""Operators give the same rows whether long series are split into chunks or not."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tickwise.operators import models, risk, streaks
from tickwise.operators.metrics import series_metrics
from tickwise.operators.recursion import solve

SMALL = 37
WHOLE = 10**9


@pytest.fixture(scope="module")
def ts(spark):
    rnd = random.Random(5)
    rows = []
    for coin, n in (("big", 900), ("mid", 120), ("tiny", 3)):
        p = 50.0
        for i in range(n):
            p = max(0.5, p * (1 + rnd.gauss(0, 0.05)))
            price = None if rnd.random() < 0.03 else round(p, 3)
            vol = None if rnd.random() < 0.03 else rnd.choice([1.0, 2.0, 50.0])
            rows.append((dt.datetime(2024, 1, 1) + dt.timedelta(hours=5 * i), coin, coin.upper(), "usd", price, 10.0, vol))
    prices = spark.createDataFrame(rows, "timestamp timestamp_ntz, coin_id string, symbol string, vs_currency string, "
                                         "price double, market_cap double, volume double")
    return series_metrics(prices, target_rows=WHOLE).cache()


def _rows(df, keys=("coin_id", "vs_currency", "timestamp")):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


def test_series_metrics(spark, ts):
    prices = ts.select("timestamp", "coin_id", "symbol", "vs_currency", "price", "market_cap", "volume")
    assert _rows(series_metrics(prices, target_rows=SMALL)) == _rows(ts)


@pytest.mark.parametrize("op", [
    lambda ts, t: streaks.streak_groups(ts, "loss", target_rows=t),
    lambda ts, t: risk.volume_spikes(ts, target_rows=t),
    lambda ts, t: risk.drawdown_episodes(ts, target_rows=t),
    lambda ts, t: risk.ma_crossover_events(ts, "ma_50", "ma_200", target_rows=t),
    lambda ts, t: risk.ewma_volatility(ts, target_rows=t),
    lambda ts, t: models.ar1_return_model(ts, target_rows=t),
])
def test_operator_same_when_chunked(spark, ts, op):
    assert _rows(op(ts, SMALL)) == _rows(op(ts, WHOLE))


def test_ewma_matches_recursion(spark, ts):
    got = risk.ewma_volatility(ts, 0.94, target_rows=SMALL).where("coin_id = 'big'").orderBy("timestamp").collect()
    r = [row["return"] for row in got]
    v, want = r[0] ** 2, []
    for i, x in enumerate(r):
        v = x * x if i == 0 else 0.94 * v + 0.06 * x * x
        want.append(v)
    assert [row["ewma_variance"] for row in got] == pytest.approx(want, rel=1e-12)


def test_solve_long_recursion():
    import numpy as np
    x = np.ones(5000)
    got = solve(0.5, x)
    assert got[-1] == pytest.approx(2.0)
