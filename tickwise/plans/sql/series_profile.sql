-- Data-quality profile per series.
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
), raw AS (
    SELECT coin_id, vs_currency, count(*) AS n_raw_rows FROM market_history GROUP BY 1, 2
), dist AS (
    SELECT coin_id, vs_currency, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM market_history) GROUP BY 1, 2
), versions AS (
    SELECT coin_id, vs_currency, "timestamp", count(*) AS n_versions
    FROM (SELECT DISTINCT coin_id, vs_currency, "timestamp", price, market_cap, volume FROM market_history)
    GROUP BY 1, 2, 3
), revised AS (
    SELECT coin_id, vs_currency, count(*) AS n FROM versions WHERE n_versions >= 2 GROUP BY 1, 2
), c AS (
    SELECT coin_id, vs_currency, count(*) AS n_current_rows, min("timestamp") AS first_timestamp,
           max("timestamp") AS last_timestamp,
           count(*) FILTER (WHERE price IS NULL) AS n_null_price,
           count(*) FILTER (WHERE price = 0) AS n_zero_price,
           count(*) FILTER (WHERE market_cap IS NULL) AS n_null_market_cap,
           count(*) FILTER (WHERE market_cap = 0) AS n_zero_market_cap,
           count(*) FILTER (WHERE volume IS NULL) AS n_null_volume
    FROM cur GROUP BY 1, 2
)
SELECT raw.coin_id, raw.vs_currency, raw.n_raw_rows, raw.n_raw_rows - dist.n_distinct AS n_exact_duplicates,
       coalesce(c.n_current_rows, 0) AS n_current_rows, coalesce(revised.n, 0) AS n_revised_instants,
       c.first_timestamp, c.last_timestamp,
       coalesce(c.n_null_price, 0) AS n_null_price, coalesce(c.n_zero_price, 0) AS n_zero_price,
       coalesce(c.n_null_market_cap, 0) AS n_null_market_cap, coalesce(c.n_zero_market_cap, 0) AS n_zero_market_cap,
       coalesce(c.n_null_volume, 0) AS n_null_volume
FROM raw
JOIN dist USING (coin_id, vs_currency)
LEFT JOIN revised USING (coin_id, vs_currency)
LEFT JOIN c USING (coin_id, vs_currency)
