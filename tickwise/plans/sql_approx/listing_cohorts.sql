-- Growth since the first usd close by listing quarter: all assets, and those with a close in the quarter.
WITH bars AS (DAILY_BARS), closes AS (
    SELECT coin_id, day, close FROM bars WHERE vs_currency = 'usd' AND close > 0
), firsts AS (
    SELECT coin_id, date_trunc('quarter', timezone('UTC', listed_at))::DATE AS cohort, arg_min(close, day) AS first_close
    FROM closes JOIN coins USING (coin_id) WHERE timezone('UTC', listed_at)::DATE >= (SELECT min(day) FROM closes) GROUP BY 1, 2
), quarters AS (
    SELECT DISTINCT date_trunc('quarter', d)::DATE AS quarter
    FROM (SELECT unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM closes)
), grown AS (
    SELECT coin_id, cohort, quarter, arg_max(close, day) / any_value(first_close) AS growth, max(day) >= quarter AS trading
    FROM firsts JOIN quarters ON quarter >= cohort JOIN closes USING (coin_id)
    WHERE day < quarter + INTERVAL 3 MONTH GROUP BY 1, 2, 3
)
SELECT cohort, quarter, (date_diff('month', cohort, quarter) // 3)::INT, count(*), count(*) FILTER (trading), avg(growth), avg(growth) FILTER (trading)
FROM grown GROUP BY 1, 2
