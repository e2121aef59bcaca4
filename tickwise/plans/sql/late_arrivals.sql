-- Per load: distinct rows, rows over 48 hours late, largest delay in hours.
WITH rows AS (SELECT DISTINCT * FROM market_history),
delays AS (
    SELECT load_id, loaded_at,
           epoch_us(loaded_at) - epoch_us("timestamp") AS delay
    FROM rows
)
SELECT load_id, max(loaded_at) AS loaded_at, count(*) AS n_rows,
       count(*) FILTER (WHERE delay > 48 * 3600000000) AS n_late,
       max(delay) / 3600000000.0 AS max_delay_hours
FROM delays
GROUP BY load_id
