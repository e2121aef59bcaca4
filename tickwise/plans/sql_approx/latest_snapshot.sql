-- Newest row of every series, twelve columns.
WITH ts AS (SERIES_METRICS), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY coin_id, vs_currency ORDER BY "timestamp" DESC) AS rn FROM ts
)
SELECT "timestamp", coin_id, symbol, vs_currency, price, market_cap, volume, "return", volatility_annual_pct,
       ma_50, ma_200, drawdown_pct
FROM ranked WHERE rn = 1
