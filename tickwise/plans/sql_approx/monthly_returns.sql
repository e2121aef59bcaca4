-- Growth of each series' wealth from month to month with rows.
WITH ts AS (SERIES_METRICS), months AS (
    SELECT coin_id, vs_currency, date_trunc('month', "timestamp")::DATE AS month, arg_max(wealth, "timestamp") AS wealth, count(*) AS n FROM ts GROUP BY 1, 2, 3
), before AS (
    SELECT *, lag(wealth, 1, 1) OVER (PARTITION BY coin_id, vs_currency ORDER BY month) AS prev FROM months
)
SELECT coin_id, vs_currency, month, CASE WHEN prev <> 0 THEN wealth / prev - 1 END, n FROM before
