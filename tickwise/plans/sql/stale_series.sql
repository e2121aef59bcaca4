-- Active entries with no observation within three days of 2025-12-31 23:59:59.999999 UTC.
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
), newest AS (
    SELECT coin_id, vs_currency, max("timestamp") AS last_timestamp
    FROM cur WHERE "timestamp" <= TIMESTAMP '2025-12-31 23:59:59.999999' GROUP BY 1, 2
), aged AS (
    SELECT t.track_id, lower(trim(t.coin_id)) AS coin_key, lower(trim(t.vs_currency)) AS vs_key, n.last_timestamp,
           CAST(floor((epoch_us(TIMESTAMP '2025-12-31 23:59:59.999999') - epoch_us(n.last_timestamp)) / 86400000000.0) AS INTEGER) AS age_days
    FROM tracked_assets t
    LEFT JOIN newest n ON n.coin_id = lower(trim(t.coin_id)) AND n.vs_currency = lower(trim(t.vs_currency))
    WHERE t.active
)
SELECT * FROM aged WHERE last_timestamp IS NULL OR age_days > 3
