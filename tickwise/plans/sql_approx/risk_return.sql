-- Annualised mean return and population volatility per series.
WITH ts AS (SERIES_METRICS)
SELECT coin_id, vs_currency, arg_max(symbol, "timestamp") AS symbol, avg("return") * 365 AS approx_annual_return,
       stddev_pop("return") * sqrt(365) AS approx_annual_volatility
FROM ts GROUP BY 1, 2
