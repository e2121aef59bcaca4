-- Every version of every series instant, and from when to when it was current.
WITH loads AS (
    SELECT coin_id, vs_currency, "timestamp", loaded_at, upper(trim(symbol)) AS symbol,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
    FROM market_history
    QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, "timestamp", loaded_at ORDER BY load_id DESC) = 1
), changed AS (
    SELECT * FROM loads
    QUALIFY row(symbol, price, market_cap, volume) IS DISTINCT FROM
            lag(row(symbol, price, market_cap, volume)) OVER (PARTITION BY coin_id, vs_currency, "timestamp" ORDER BY loaded_at)
)
SELECT coin_id, vs_currency, "timestamp",
       CAST(row_number() OVER instant AS INT) AS version_no, symbol, price, market_cap, volume,
       loaded_at AS valid_from, lead(loaded_at) OVER instant AS valid_to
FROM changed WINDOW instant AS (PARTITION BY coin_id, vs_currency, "timestamp" ORDER BY loaded_at)
