"""Worked months of the momentum backtest, correlation regimes against all pairs, risk parity with missing days."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest
from tickwise.operators.correlation import correlation_regimes
from tickwise.operators.models import risk_parity_weights

BARS = "coin_id string, vs_currency string, day date, close double"
RETURNS = "coin_id string, vs_currency string, day date, daily_return double"


def test_regimes_equal_all_pairs(spark):
    rng = random.Random(2)
    rows = []
    for day in range(150):
        shared = rng.gauss(0, 0.02 * (1 + day // 31 % 3))
        rows += [(f"c{i}", "usd", dt.date(2024, 1, 1) + dt.timedelta(day), shared + rng.gauss(0, 0.02)) for i in range(7) if rng.random() > 0.2 * (i % 3)]
        rows += [("flat", "usd", dt.date(2024, 1, 1) + dt.timedelta(day), 0.01)]
    got = {r.month: r for r in correlation_regimes(spark.createDataFrame(rows, RETURNS)).collect()}
    months = {}
    for coin, _, day, r in rows:
        months.setdefault(day.replace(day=1), {}).setdefault(coin, {})[day] = r
    want = {}
    for month, series in months.items():
        series = {c: s for c, s in series.items() if len(s) >= 15 and len(set(s.values())) > 1}
        z = {c: {d: (r - np.mean(list(s.values()))) / (np.std(list(s.values()), ddof=1) * np.sqrt(len(s) - 1)) for d, r in s.items()} for c, s in series.items()}
        corr = [sum(z[a][d] * z[b][d] for d in z[a].keys() & z[b].keys()) for a, b in combinations(sorted(z), 2)]
        if corr:
            want[month] = (len(z), np.mean(corr))
    assert {m: r.n_series for m, r in got.items()} == {m: n for m, (n, _) in want.items()}
    usual, spread = np.mean([c for _, c in want.values()]), np.std([c for _, c in want.values()], ddof=1)
    for m, (_, c) in want.items():
        assert got[m].avg_corr == pytest.approx(c)
        assert got[m].regime == ("high" if c > usual + spread else "low" if c < usual - spread else "normal")


def test_risk_parity_with_missing_days(spark):
    rng = np.random.default_rng(3)
    table = rng.normal(0, [0.01, 0.02, 0.05, 0.03], (60, 4)) + rng.normal(0, 0.01, (60, 1))
    gone = rng.random(table.shape) < 0.2
    rows = [(f"c{i}", dt.date(2024, 1, 1) + dt.timedelta(d), float(table[d, i])) for d in range(60) for i in range(4) if not gone[d, i]]
    universe = spark.createDataFrame([(f"c{i}",) for i in range(4)], "coin_id string")
    rets = spark.createDataFrame(rows, "coin_id string, day date, daily_return double")
    got = risk_parity_weights(rets, universe).orderBy("coin_id").collect()
    x = np.where(gone, np.nan, table)
    z = np.nan_to_num((x - np.nanmean(x, 0)) / np.sqrt((~gone).sum(0) - 1))
    c, w = z.T @ z, np.array([r.weight for r in got])
    assert w.sum() == pytest.approx(1) and (w > 0).all()
    assert w * (c @ w) / (w @ c @ w) == pytest.approx([0.25] * 4) and [r.risk_share for r in got] == pytest.approx([0.25] * 4)
    one = rets.where("coin_id != 'c3' or day = '2024-01-05'")
    assert risk_parity_weights(one, universe).count() == 0
    assert risk_parity_weights(rets.where("coin_id != 'c3'"), universe).count() == 0
