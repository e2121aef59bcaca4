"""Rules that must hold to the last row or digit: tails, rounding, positions, bodies, zones."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tickwise.functions.columns import ntz_micros, round_half_away
from tickwise.operators.components import connected_components
from tickwise.operators.correlation import beta_to_benchmark
from tickwise.operators.risk import value_at_risk
from tickwise.sources.payload import classify

USABLE = '{"prices": [[1, 2.5]], "market_caps": [], "total_volumes": []}'


def test_value_at_risk_takes_a_whole_twentieth(spark):
    """Series of n returns 1 to n, and one whose smallest returns tie."""
    sizes = {"a": 19, "b": 20, "c": 21, "d": 40, "e": 100}
    rows = [(name, "usd", float(v)) for name, n in sizes.items() for v in range(1, n + 1)] + [("t", "usd", v) for v in [-1.0] * 3 + [2.0] * 37]
    got = {r.coin_id: (r.n_returns, r.var_95, r.es_95) for r in value_at_risk(spark.createDataFrame(rows, "coin_id string, vs_currency string, return double")).collect()}
    assert got == {"a": (19, None, None), "b": (20, 1.0, 1.0), "c": (21, 2.0, 1.5), "d": (40, 2.0, 1.5), "e": (100, 5.0, 3.0), "t": (40, -1.0, -1.0)}


@pytest.mark.parametrize("value, places, want", [
    (1.2349999999, 2, 1.23), (1.235, 2, 1.24), (-1.235, 2, -1.24), (1.005, 2, 1.01), (0.0000005, 6, 0.000001), (0.00000049999, 6, 0.0),
    (0.123456785, 8, 0.12345679), (0.1234567849, 8, 0.12345678), (float("nan"), 2, None), (None, 2, None)])
def test_ties_round_away_from_zero(spark, value, places, want):
    assert spark.createDataFrame([(value,)], "x double").select(round_half_away("x", places)).first()[0] == want


@pytest.mark.parametrize("body, reason", [
    (USABLE, None), (f" {USABLE}\n", None), (USABLE + " xx", "bad_json"), (USABLE + USABLE, "bad_json"), (f"{USABLE},{USABLE}", "bad_json"),
    (USABLE.replace('"', "'"), "bad_json"), (f"[{USABLE}]", "bad_json"), ("null", "bad_json"), ("", "bad_json"), (None, "no_body"), ("{}", "missing_list")])
def test_a_body_is_one_json_object(spark, body, reason):
    """Made-up bodies, some damaged on purpose."""
    assert classify(spark.createDataFrame([(200, body)], "status_code int, body string")).first().reason == reason


def test_wall_clock_does_not_depend_on_the_session_zone(spark):
    """02:30 does not exist in New York on that day."""
    table = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30, 0, 123456),), (dt.datetime(1969, 12, 31, 23, 59, 59),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r[0] for r in table.select(ntz_micros("t")).collect()] == [1741487400123456, -1_000_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_components_of_a_long_chain(spark):
    """A chain of 300 vertices in mixed order, a loop and a vertex of its own."""
    order = [(37 * i) % 300 for i in range(300)]
    edges = spark.createDataFrame([*zip(order, order[1:], strict=False), (500, 500)], "src long, dst long")
    vertices = spark.createDataFrame([(v,) for v in [*order, 500, 600]], "id long")
    assert {r.id: r.label for r in connected_components(vertices, edges).collect()} == {**dict.fromkeys(order, 0), 500: 500, 600: 600}


def test_a_series_without_prices_has_a_beta_row(spark):
    returns = spark.createDataFrame([("aurelium", "usd", dt.date(2025, 1, d), math.sin(d)) for d in range(1, 32)], "coin_id string, vs_currency string, day date, daily_return double")
    bars = spark.createDataFrame([("aurelium", "usd"), ("silent", "usd"), ("silent", "eur")], "coin_id string, vs_currency string")
    got = {r.coin_id: (r.n_days, r.beta) for r in beta_to_benchmark(returns, bars).collect()}
    assert got["silent"] == (0, None) and got["aurelium"] == (31, pytest.approx(1.0))
