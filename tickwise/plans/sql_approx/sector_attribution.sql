-- Monthly usd market return by sector, weighted by market cap at the end of the month before.
WITH bars AS (DAILY_BARS), closes AS (
    SELECT coin_id, date_trunc('month', day)::DATE AS month, arg_max(close, day) AS close
    FROM bars WHERE vs_currency = 'usd' AND close > 0 GROUP BY 1, 2
), starts AS (
    SELECT coin_id, (date_trunc('month', day) + INTERVAL 1 MONTH)::DATE AS month, arg_max(close, day) AS close, arg_max(market_cap, day) AS cap
    FROM bars WHERE vs_currency = 'usd' AND close > 0 AND market_cap > 0 GROUP BY 1, 2
), held AS (
    SELECT month, coalesce(category, 'unknown') AS sector, cap, c.close / s.close - 1 AS r
    FROM starts s JOIN closes c USING (coin_id, month) LEFT JOIN coins USING (coin_id)
), market AS (
    SELECT month, sum(cap) AS cap, sum(cap * r) / sum(cap) AS market_return FROM held GROUP BY 1
)
SELECT month, sector, count(*), sum(h.cap) / any_value(m.cap), sum(h.cap * r) / sum(h.cap), sum(h.cap * r) / any_value(m.cap), any_value(market_return)
FROM held h JOIN market m USING (month) GROUP BY 1, 2
