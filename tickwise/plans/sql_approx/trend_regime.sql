-- Rows above and at-or-below the 200-row average per series.
WITH ts AS (SERIES_METRICS)
SELECT coin_id, vs_currency, arg_max(symbol, "timestamp") AS symbol,
       count(*) FILTER (WHERE price > ma_200) AS days_above_ma_200, count(*) FILTER (WHERE price <= ma_200) AS days_below_ma_200
FROM ts GROUP BY 1, 2
