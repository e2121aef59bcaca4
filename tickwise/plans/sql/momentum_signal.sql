-- Seven-row price change with a four-level label.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY coin_id, vs_currency, "timestamp" ORDER BY loaded_at DESC, load_id DESC) AS rn
    FROM market_history
), cur AS (
    SELECT "timestamp", coin_id, upper(trim(symbol)) AS symbol, vs_currency,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           load_id, loaded_at
    FROM ranked WHERE rn = 1
), lagged AS (
    SELECT coin_id, vs_currency, "timestamp", symbol, price,
           lag(price, 7) OVER (PARTITION BY coin_id, vs_currency ORDER BY "timestamp") AS price_lagged
    FROM cur
), x AS (
    SELECT *, CASE WHEN price_lagged <> 0 THEN (price - price_lagged) / price_lagged END AS chg
    FROM lagged WHERE price_lagged IS NOT NULL
)
SELECT coin_id, vs_currency, "timestamp", symbol,
       CAST(round(CAST(price AS DECIMAL(38, 8)), 2) AS DOUBLE) AS current_price,
       CAST(round(CAST(price_lagged AS DECIMAL(38, 8)), 2) AS DOUBLE) AS price_7d_ago,
       CAST(round(CAST(chg * 100 AS DECIMAL(38, 8)), 2) AS DOUBLE) AS price_change_7d_pct,
       CASE WHEN chg > 0.5 THEN 'Strong Uptrend' WHEN chg > 0 THEN 'Mild Uptrend'
            WHEN chg < -0.5 THEN 'Strong Downtrend' ELSE 'Mild Downtrend' END AS momentum_signal
FROM x
