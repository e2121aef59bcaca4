-- Monthly log growth of usd market cap, price and implied supply, and the share of the maximum supply.
WITH cur AS (CURRENT_HISTORY), months AS (
    SELECT coin_id, date_trunc('month', "timestamp")::DATE AS month, arg_max(price, "timestamp") AS price, arg_max(market_cap, "timestamp") AS cap
    FROM cur WHERE vs_currency = 'usd' AND price > 0 AND market_cap > 0 GROUP BY 1, 2
)
SELECT m.coin_id, m.month, m.cap / m.price, ln(m.cap / p.cap), ln(m.price / p.price), ln((m.cap / m.price) / (p.cap / p.price)),
       CASE WHEN max_supply > 0 AND NOT isnan(max_supply) THEN m.cap / m.price / max_supply END
FROM months m LEFT JOIN months p ON p.coin_id = m.coin_id AND p.month + INTERVAL 1 MONTH = m.month LEFT JOIN coins c ON c.coin_id = m.coin_id
