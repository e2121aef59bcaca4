-- Non-missing returns of the series whose ticker is AUR, with their UTC day.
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
), filled AS (
    SELECT *, last_value(price IGNORE NULLS) OVER (
        PARTITION BY coin_id, vs_currency ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM cur
), ts AS (
    SELECT *, CASE WHEN lag(f) OVER w <> 0 THEN f / lag(f) OVER w - 1 END AS "return"
    FROM filled WINDOW w AS (PARTITION BY coin_id, vs_currency ORDER BY "timestamp")
)
SELECT CAST(CAST("timestamp" AS DATE) AS TIMESTAMP) AS day, "timestamp", coin_id, vs_currency, symbol, "return"
FROM ts
WHERE upper(trim(symbol)) = 'AUR' AND "return" IS NOT NULL
