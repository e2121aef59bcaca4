-- Share of usd series above their 200-row moving average on each day.
WITH ts AS (SERIES_METRICS), last AS (
    SELECT coin_id, "timestamp"::DATE AS day, arg_max(row(price, ma_200), "timestamp") AS r FROM ts WHERE vs_currency = 'usd' GROUP BY 1, 2
), known AS (
    SELECT day, (r[1] > r[2])::INT AS above FROM last WHERE r[1] IS NOT NULL AND r[2] IS NOT NULL
)
SELECT day, count(*), sum(above)::BIGINT, 100.0::DOUBLE * sum(above) / count(*) FROM known GROUP BY 1
