-- Ten largest usd series by market cap per day.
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
), bars AS (
    SELECT coin_id, vs_currency, CAST("timestamp" AS DATE) AS day, arg_max(symbol, "timestamp") AS symbol,
           arg_max(market_cap, CASE WHEN market_cap IS NOT NULL THEN "timestamp" END) AS market_cap
    FROM cur GROUP BY 1, 2, 3
), top AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY market_cap DESC, coin_id) AS INTEGER) AS rank,
           coin_id, symbol, market_cap
    FROM bars WHERE vs_currency = 'usd' AND market_cap > 0
)
SELECT * FROM top WHERE rank <= 10
