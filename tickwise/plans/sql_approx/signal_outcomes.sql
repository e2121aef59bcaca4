-- Returns 1, 7 and 30 days after each momentum label, and their excess over all labels on the same days.
WITH lagged AS (LAGGED_PRICE), bars AS (DAILY_BARS), closes AS (
    SELECT coin_id, day, close FROM bars WHERE vs_currency = 'usd' AND close > 0
), changes AS (
    SELECT coin_id, "timestamp"::DATE AS day, arg_max(coalesce(CASE WHEN price_lagged <> 0 THEN (price - price_lagged) / price_lagged END, 0), "timestamp") AS x
    FROM lagged WHERE vs_currency = 'usd' AND price_lagged IS NOT NULL GROUP BY 1, 2
), seen AS (
    SELECT coin_id, a.day, h, CASE WHEN x > 0.5 THEN 'Strong Uptrend' WHEN x > 0 THEN 'Mild Uptrend' WHEN x < -0.5 THEN 'Strong Downtrend' ELSE 'Mild Downtrend' END AS label,
           b.close / a.close - 1 AS outcome
    FROM changes JOIN closes a USING (coin_id, day) CROSS JOIN (VALUES (1), (7), (30)) AS t(h) JOIN closes b ON b.coin_id = a.coin_id AND b.day = a.day + h
), judged AS (
    SELECT *, outcome - avg(outcome) OVER (PARTITION BY day, h) AS excess FROM seen
)
SELECT label, h, count(*), count(DISTINCT coin_id), avg(outcome), avg((outcome > 0)::INT), avg(excess) FROM judged GROUP BY 1, 2
