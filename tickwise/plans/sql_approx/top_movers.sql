-- The ten largest rises and falls of usd closes over the seven days to the last day with any.
WITH bars AS (DAILY_BARS), closes AS (
    SELECT coin_id, symbol, day, close FROM bars WHERE vs_currency = 'usd' AND close IS NOT NULL
), moved AS (
    SELECT a.coin_id, a.symbol, a.close, b.close AS before, (a.close / b.close - 1) * 100 AS change
    FROM closes a JOIN closes b ON b.coin_id = a.coin_id AND b.day = a.day - 7
    WHERE a.day = (SELECT max(day) FROM closes) AND b.close > 0
), ranked AS (
    SELECT 'gainers' AS side, row_number() OVER (ORDER BY change DESC, coin_id) AS place, * FROM moved
    UNION ALL SELECT 'losers', row_number() OVER (ORDER BY change, coin_id), * FROM moved
)
SELECT side, place::INT, coin_id, symbol, close, before, change FROM ranked WHERE place <= 10
