-- Deepest drawdown per series, from the time-series table.
WITH ts AS (SERIES_METRICS)
SELECT coin_id, vs_currency, arg_max(symbol, "timestamp") AS symbol, min(drawdown_pct) AS max_drawdown_pct
FROM ts GROUP BY 1, 2
