"""Hand-worked cases for the time-series table and the questions asked of it."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from tickwise.operators import  streaks
from tickwise.operators.metrics import series_metrics
from tests.helpers import price_frame

WORKED = [100, 110, 121, 133.1, 66.55, 53.24, 53.24, 66.55]


@pytest.fixture(scope="module")
def worked(spark):
    return series_metrics(price_frame(spark, {("x", "X", "usd"): WORKED}), window_vol=3).cache()


def _one(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


def test_streaks_both_directions(worked):
    gain = streaks.streak_summary(streaks.streak_table(streaks.streak_groups(worked, "gain")), worked).collect()[0]
    assert (gain["longest_loss_streak_days"], gain["worst_streak_cumulative_return"]) == (3, 0.25)
    loss = streaks.streak_summary(streaks.streak_table(streaks.streak_groups(worked, "loss")), worked).collect()[0]
    assert loss["longest_loss_streak_days"] == 2
    assert loss["worst_streak_cumulative_return"] == pytest.approx(-0.7)


def test_calendar_gaps_do_not_matter(spark):
    a = series_metrics(price_frame(spark, {("x", "X", "usd"): WORKED}), window_vol=3).orderBy("timestamp").collect()
    b = series_metrics(price_frame(spark, {("x", "X", "usd"): WORKED}, step_days=3), window_vol=3).orderBy("timestamp").collect()
    for ra, rb in zip(a, b):
        assert ra["drawdown_pct"] == rb["drawdown_pct"]
        assert (ra["volatility_annual_pct"] is None) == (rb["volatility_annual_pct"] is None)
