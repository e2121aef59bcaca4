-- Missing calendar days between consecutive days with rows.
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
), days AS (
    SELECT DISTINCT coin_id, vs_currency, CAST("timestamp" AS DATE) AS day FROM cur
), paired AS (
    SELECT coin_id, vs_currency, lag(day) OVER (PARTITION BY coin_id, vs_currency ORDER BY day) AS gap_start,
           day AS gap_end
    FROM days
)
SELECT coin_id, vs_currency, gap_start, gap_end, CAST(gap_end - gap_start - 1 AS INTEGER) AS missing_days
FROM paired
WHERE gap_end - gap_start > 1
