"""Provider payload parsing, alignment, quarantine and the alignment report.

All response bodies below are made up for the tests, including the broken ones.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tickwise.operators import ingest

RESP_SCHEMA = ("response_id long, track_id long, coin_id string, vs_currency string, days int, interval string, "
               "requested_at timestamp, status_code int, body string")
TRACK_SCHEMA = ("track_id long, coin_id string, symbol string, vs_currency string, history_days int, "
                "active boolean, added_at timestamp")

RAGGED = ('{"prices": [[1704153600000, 110], [1704067200000, 100], [1704240000000, 121]],'
          ' "market_caps": [[1704067200000, 1000], [1704153600000, null], [1704240000000, 1210]],'
          ' "total_volumes": [[1704067200000, 5], [1704153600000, 6]]}')
COERCE = ('{"prices": [[1, "1.5"], [2, "x"], [3, "NaN"], [4, null], ["5", 1], [6.5, 1]],'
          ' "market_caps": [[1, 1], [2, 1], [3, 1], [4, 1], [5, 1], [6, 1]],'
          ' "total_volumes": [[1, 1], [2, 1], [3, 1], [4, 1], [5, 1], [6, 1]]}')
REPEAT = ('{"prices": [[1, 10], [1, 11], [2, 12]], "market_caps": [[1, 5], [2, 6]],'
          ' "total_volumes": [[2, 7], [1, 8]]}')
NOW = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)


def _responses(spark, bodies):
    rows = [(i, 1, "coin", "usd", 365, "daily", NOW, status, body) for i, (status, body) in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, RESP_SCHEMA)


def _tracked(spark, active=True, symbol=" abc "):
    return spark.createDataFrame([(1, "coin", symbol, "usd", 365, active, NOW)], TRACK_SCHEMA)


def test_ragged_unordered_payload(spark):
    got = ingest.market_chart_ingest(_responses(spark, [(200, RAGGED)]), _tracked(spark)).orderBy("timestamp").collect()
    assert [(r["timestamp"], r["price"], r["market_cap"], r["volume"]) for r in got] == [
        (dt.datetime(2024, 1, 1), 100.0, 1000.0, 5.0),
        (dt.datetime(2024, 1, 2), 110.0, None, 6.0),
    ]
    assert {r["symbol"] for r in got} == {"ABC"}


def test_value_coercion_and_bad_first_items(spark):
    got = ingest.market_chart_ingest(_responses(spark, [(200, COERCE)]), _tracked(spark)).orderBy("timestamp").collect()
    assert [r["price"] for r in got] == [1.5, None, None, None]


def test_repeated_instants_multiply(spark):
    got = ingest.market_chart_ingest(_responses(spark, [(200, REPEAT)]), _tracked(spark)).collect()
    assert len(got) == 3


def test_inactive_or_untracked_responses_are_skipped(spark):
    assert ingest.market_chart_ingest(_responses(spark, [(200, RAGGED)]), _tracked(spark, active=False)).count() == 0


@pytest.mark.parametrize("status,body,reason", [
    (500, '{"error": "x"}', "http_error"),
    (200, None, "no_body"),
    (200, '{"prices": [[1, 2]], "market_caps": [[1, 2]], "total_vol', "bad_json"),
    (200, "<html>busy</html>", "bad_json"),
    (200, "[1, 2]", "bad_json"),
    (200, '{"prices": [], "market_caps": []}', "missing_list"),
    (200, '{"prices": {"a": 1}, "market_caps": [], "total_volumes": []}', "missing_list"),
    (200, '{"prices": null, "market_caps": [], "total_volumes": []}', "missing_list"),
    (200, '{"prices": [], "market_caps": [], "total_volumes": []}', "empty"),
    (200, RAGGED, None),
])
def test_quarantine_reason(spark, status, body, reason):
    got = ingest.response_quarantine(_responses(spark, [(status, body)])).collect()
    assert [r["reason"] for r in got] == ([] if reason is None else [reason])


def test_alignment_report(spark):
    rep = {r["response_id"]: r for r in ingest.payload_alignment_report(
        _responses(spark, [(200, RAGGED), (200, REPEAT), (500, "{}")])).collect()}
    assert set(rep) == {1, 2}
    a = rep[1]
    assert (a["n_prices"], a["n_market_caps"], a["n_volumes"], a["n_aligned"], a["n_instants"], a["n_dropped"],
            a["n_repeated"], a["ordered"]) == (3, 3, 2, 2, 3, 1, 0, False)
    b = rep[2]
    assert (b["n_aligned"], b["n_instants"], b["n_dropped"], b["n_repeated"], b["ordered"]) == (3, 2, 0, 2, False)


def test_fetch_failures(spark):
    got = ingest.fetch_failures(_responses(spark, [(200, RAGGED), (429, None), (200, "oops")])).collect()[0]
    assert (got["n_requests"], got["n_failed"], got["failure_rate"]) == (3, 2, pytest.approx(2 / 3))
