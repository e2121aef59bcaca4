-- Each usd series' share of the day's total market cap.
WITH bars AS (DAILY_BARS)
SELECT day, coin_id, market_cap, sum(market_cap) OVER (PARTITION BY day), 100 * market_cap / sum(market_cap) OVER (PARTITION BY day)
FROM bars WHERE vs_currency = 'usd' AND market_cap > 0
