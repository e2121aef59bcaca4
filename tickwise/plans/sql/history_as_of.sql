-- Current history as known at 2025-06-30 23:59:59.999999 UTC.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY coin_id, vs_currency, "timestamp" ORDER BY loaded_at DESC, load_id DESC) AS rn
    FROM market_history
    WHERE loaded_at <= TIMESTAMPTZ '2025-06-30 23:59:59.999999+00:00'
)
SELECT "timestamp", coin_id, upper(trim(symbol)) AS symbol, vs_currency,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       load_id, loaded_at
FROM ranked WHERE rn = 1
