-- Daily mean, sample deviation and annualised Sharpe ratio per series, rounded to six decimals.
WITH ts AS (SERIES_METRICS), s AS (
    SELECT coin_id, vs_currency, arg_max(symbol, "timestamp") AS symbol, count("return") AS n,
           avg("return") AS m, stddev_samp("return") AS sd
    FROM ts GROUP BY 1, 2
)
SELECT coin_id, vs_currency, symbol, round(m, 6) AS daily_avg_return, round(sd, 6) AS daily_volatility,
       round(CASE WHEN sd <> 0 THEN m / sd * sqrt(365) END, 6) AS sharpe_ratio_annualized
FROM s WHERE n > 0
