-- Mean rolling volatility per series.
WITH ts AS (SERIES_METRICS)
SELECT coin_id, vs_currency, arg_max(symbol, "timestamp") AS symbol, avg(volatility_annual_pct) AS avg_annualized_volatility
FROM ts GROUP BY 1, 2
