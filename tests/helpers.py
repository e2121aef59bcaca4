"""Small DataFrames built by the tests."""

from __future__ import annotations

import datetime as dt

PRICE_SCHEMA = (
    "timestamp timestamp_ntz, coin_id string, symbol string, vs_currency string, "
    "price double, market_cap double, volume double"
)


def price_frame(spark, series: dict, step_days: int = 1, start=dt.datetime(2024, 1, 1)):
    """Rows for {(coin_id, symbol, vs_currency): [prices]} on consecutive days."""
    rows = []
    for (coin, sym, vs), prices in series.items():
        for i, p in enumerate(prices):
            rows.append((start + dt.timedelta(days=i * step_days), coin, sym, vs,
                         None if p is None else float(p), 1000.0 + i, 10.0 + i))
    return spark.createDataFrame(rows, PRICE_SCHEMA)
