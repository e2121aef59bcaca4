"""Current history resolution, as-of reconstruction and the merge of both landing tables."""

from __future__ import annotations

import datetime as dt

from tickwise.operators.history import current_history, history_as_of, upsert

HIST_SCHEMA = ("coin_id string, symbol string, vs_currency string, timestamp timestamp_ntz, price double, "
               "market_cap double, volume double, load_id long, loaded_at timestamp")
T0 = dt.datetime(2024, 1, 1)
UTC = dt.timezone.utc


def _hist(spark, rows):
    return spark.createDataFrame(rows, HIST_SCHEMA)


def test_latest_load_wins_and_nan_becomes_null(spark):
    rows = [
        ("a", "aur ", "usd", T0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 1, 2, tzinfo=UTC)),
        ("a", "aur", "usd", T0, 2.0, float("nan"), 0.0, 2, dt.datetime(2024, 1, 3, tzinfo=UTC)),
        ("a", "aur", "usd", T0, 3.0, 1.0, 1.0, 3, dt.datetime(2024, 1, 3, tzinfo=UTC)),
        ("a", "aur", "usd", T0, 3.0, 1.0, 1.0, 3, dt.datetime(2024, 1, 3, tzinfo=UTC)),
        ("a", "aur", "eur", T0, float("nan"), 1.0, 1.0, 1, dt.datetime(2024, 1, 2, tzinfo=UTC)),
    ]
    got = {r["vs_currency"]: r for r in current_history(_hist(spark, rows)).collect()}
    assert got["usd"]["price"] == 3.0 and got["usd"]["load_id"] == 3 and got["usd"]["symbol"] == "AUR"
    assert got["eur"]["price"] is None


def test_as_of_hides_later_loads(spark):
    rows = [
        ("a", "A", "usd", T0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 1, 2, tzinfo=UTC)),
        ("a", "A", "usd", T0, 2.0, 1.0, 1.0, 2, dt.datetime(2024, 2, 2, tzinfo=UTC)),
        ("a", "A", "usd", T0 + dt.timedelta(days=1), 2.0, 1.0, 1.0, 2, dt.datetime(2024, 2, 2, tzinfo=UTC)),
    ]
    got = history_as_of(_hist(spark, rows), dt.datetime(2024, 1, 31, tzinfo=UTC)).collect()
    assert [(r["timestamp"], r["price"]) for r in got] == [(T0, 1.0)]


CAND_SCHEMA = ("timestamp timestamp_ntz, coin_id string, symbol string, vs_currency string, price double, "
               "market_cap double, volume double, source string, version_at timestamp, _id long")


def test_upsert_order_and_idempotence(spark):
    v = dt.datetime(2024, 1, 2, tzinfo=UTC)
    rows = [
        (T0, "a", "A", "usd", 1.0, 1.0, 1.0, "history", v, 7),
        (T0, "a", "A", "usd", 2.0, 1.0, 1.0, "response", v, 1),
        (T0, "a", "A", "usd", 3.0, 1.0, 1.0, "response", v - dt.timedelta(hours=1), 9),
        (T0 + dt.timedelta(days=1), "a", "A", "usd", 5.0, 1.0, 1.0, "response", v, 4),
        (T0 + dt.timedelta(days=1), "a", "A", "usd", 4.0, 1.0, 1.0, "response", v, 4),
    ]
    cands = spark.createDataFrame(rows, CAND_SCHEMA)
    once = sorted((r["timestamp"], r["price"], r["source"]) for r in upsert(cands).collect())
    assert once == [(T0, 2.0, "response"), (T0 + dt.timedelta(days=1), 4.0, "response")]
    again = sorted((r["timestamp"], r["price"], r["source"]) for r in upsert(cands.unionByName(cands)).collect())
    assert again == once
    shuffled = sorted((r["timestamp"], r["price"], r["source"]) for r in upsert(cands.orderBy("price")).collect())
    assert shuffled == once
