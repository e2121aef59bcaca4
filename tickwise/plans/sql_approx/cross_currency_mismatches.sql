-- Quotes over half a percent away from the usd price at the day's median exchange rate.
WITH cur AS (CURRENT_HISTORY), quotes AS (
    SELECT q.coin_id, q.vs_currency, q."timestamp", q.price, u.price AS usd_price, q."timestamp"::DATE AS day
    FROM cur q JOIN cur u ON u.coin_id = q.coin_id AND u."timestamp" = q."timestamp" AND u.vs_currency = 'usd'
    WHERE q.vs_currency <> 'usd' AND q.price > 0 AND u.price > 0
), latest AS (
    SELECT coin_id, vs_currency, day, arg_max(price / usd_price, "timestamp") AS ratio FROM quotes GROUP BY 1, 2, 3
), rates AS (
    SELECT vs_currency, day, median(ratio) AS rate, count(*) AS n FROM latest GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT coin_id, vs_currency, "timestamp", price, usd_price, rate, n, price / usd_price / rate - 1
FROM quotes JOIN rates USING (vs_currency, day) WHERE abs(price / usd_price / rate - 1) > 0.005
