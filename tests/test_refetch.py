"""Missing days at the borders of listing, delisting and the trailing window; turnover and spikes by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tickwise.operators.refetch import refetch_plan
from tickwise.operators.risk import liquidity_profile

AS_OF = dt.datetime(2024, 1, 10, 12, tzinfo=dt.timezone.utc)


def test_borders(spark):
    def day(d, hour=0):
        return dt.datetime(2024, 1, d, hour)

    def instant(d, hour=0):
        return day(d, hour).replace(tzinfo=dt.timezone.utc)

    entries = spark.createDataFrame([(c, "usd", i, n) for i, (c, n) in enumerate(
        [("full", 5), ("gap", 5), ("late", 30), ("gone", 5), ("unknown", 5), ("never", 1), ("today", 3), ("dead", 3)])],
        "coin_id string, vs_currency string, track_id long, history_days int")
    coins = spark.createDataFrame([("full", None, None), ("gap", None, None), ("late", instant(8, 23), None), ("gone", None, instant(7, 1)),
                                   ("never", None, None), ("today", None, None), ("dead", None, instant(2))],
                                  "coin_id string, listed_at timestamp, delisted_at timestamp")
    prices = [("full", day(d), 1.0) for d in range(6, 11)] + [("gap", day(d), None if d == 8 else 0.0) for d in (6, 7, 8, 10)]
    prices += [("late", day(9), 1.0), ("gone", day(6, 5), 1.0), ("today", day(8), 1.0), ("today", day(9), 1.0), ("today", day(10, 13), 1.0)]
    history = spark.createDataFrame([(c, "usd", t, p) for c, t, p in prices], "coin_id string, vs_currency string, timestamp timestamp_ntz, price double")
    got = {r.coin_id: tuple(r)[3:] for r in refetch_plan(entries, coins, history, AS_OF).collect()}
    jan = [None, *(dt.date(2024, 1, d) for d in range(1, 32))]
    assert got == {"gap": (5, 2, jan[8], jan[9], 2), "late": (3, 2, jan[8], jan[10], 2), "gone": (2, 1, jan[7], jan[7], 3),
                   "never": (1, 1, jan[10], jan[10], 1), "today": (3, 1, jan[10], jan[10], 1)}


def test_liquidity_by_hand(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("x", "usd", start + dt.timedelta(d), 10.0 if d != 32 else 100.0) for d in range(34)] + [("y", "usd", start, None)]
    current = spark.createDataFrame(rows, "coin_id string, vs_currency string, timestamp timestamp_ntz, volume double")
    bars = spark.createDataFrame([("x", "usd", 10.0, 100.0), ("x", "usd", 10.0, 50.0), ("x", "usd", 1.0, 0.0), ("y", "usd", None, 5.0)],
                                 "coin_id string, vs_currency string, volume double, market_cap double")
    got = {r.coin_id: tuple(r)[2:] for r in liquidity_profile(current, bars).collect()}
    assert got["x"] == (2, pytest.approx(0.15), 4, 1, 0.25)
    assert got["y"] == (0, None, 0, 0, None)
