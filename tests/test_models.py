"""Model fits: the variance recursion and the features that a classifier reads."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from tickwise.operators.models import _variances, direction_classifier


def test_variances_follow_the_recursion():
    r = np.random.default_rng(3).normal(size=50)
    want = [0.7]
    for x in r[:-1]:
        want.append(0.1 + 0.2 * x * x + 0.6 * want[-1])
    assert np.allclose(_variances(r, 0.7, 0.1, 0.2, 0.6), want, rtol=1e-12)


def test_classifier_reads_stored_features(spark):
    """Made-up prices; scoring must not compute the features again."""
    rng, rows = random.Random(1), []
    for i in range(120):
        rows.append(("a", "usd", dt.datetime(2025, 5, 1) + dt.timedelta(days=i), 10 + rng.random(), rng.uniform(-0.1, 0.1), 50.0 + rng.random()))
    ts = spark.createDataFrame(rows, "coin_id string, vs_currency string, timestamp timestamp_ntz, price double, `return` double, volatility_annual_pct double")
    scored = direction_classifier(ts)
    assert "Window" not in scored._jdf.queryExecution().optimizedPlan().toString()
    assert scored.count() == sum(r[2] >= dt.datetime(2025, 7, 1) for r in rows)
