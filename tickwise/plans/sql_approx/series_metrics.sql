-- The fifteen-column time-series table; floating-point sums differ from Spark in the last bits.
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
)
, filled AS (
    SELECT *, last_value(price IGNORE NULLS) OVER (
        PARTITION BY coin_id, vs_currency ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM cur
), prev AS (
    SELECT *, lag(f) OVER w AS pf, lag(price) OVER w AS pp
    FROM filled WINDOW w AS (PARTITION BY coin_id, vs_currency ORDER BY "timestamp")
), r AS (
    SELECT *, CASE WHEN pf <> 0 THEN f / pf - 1 END AS "return",
           CASE WHEN pp <> 0 AND price / pp > 0 THEN ln(price / pp) END AS log_return
    FROM prev
), m AS (
    SELECT *,
        CASE WHEN count("return") OVER w30 = 30 THEN stddev_samp("return") OVER w30 * sqrt(365) * 100 END AS volatility_annual_pct,
        CASE WHEN count(price) OVER w50 = 50 THEN avg(price) OVER w50 END AS ma_50,
        CASE WHEN count(price) OVER w200 = 200 THEN avg(price) OVER w200 END AS ma_200,
        product(1 + coalesce("return", 0)) OVER wc AS wealth
    FROM r
    WINDOW w30 AS (PARTITION BY coin_id, vs_currency ORDER BY "timestamp" ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
           w50 AS (PARTITION BY coin_id, vs_currency ORDER BY "timestamp" ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
           w200 AS (PARTITION BY coin_id, vs_currency ORDER BY "timestamp" ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
           wc AS (PARTITION BY coin_id, vs_currency ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), p AS (
    SELECT *, max(wealth) OVER (PARTITION BY coin_id, vs_currency ORDER BY "timestamp"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth_peak
    FROM m
)
SELECT "timestamp", coin_id, symbol, vs_currency, price, market_cap, volume, "return", log_return,
       volatility_annual_pct, ma_50, ma_200, wealth, wealth_peak, (wealth / wealth_peak - 1) * 100 AS drawdown_pct
FROM p
