-- Per configured entry: known asset, fetch outcomes, stored history rows.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY coin_id, vs_currency, "timestamp" ORDER BY loaded_at DESC, load_id DESC) AS rn
    FROM market_history
), cur AS (
    SELECT "timestamp", coin_id, upper(trim(symbol)) AS symbol, vs_currency,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           load_id, loaded_at
    FROM ranked WHERE rn = 1
), n_hist AS (SELECT coin_id, vs_currency, count(*) AS n FROM cur GROUP BY 1, 2),
fetches AS (
    SELECT track_id, count(*) AS n_responses, count(*) FILTER (WHERE status_code = 200) AS n_ok,
           max(requested_at) FILTER (WHERE status_code = 200) AS last_ok_at
    FROM chart_responses WHERE track_id IS NOT NULL GROUP BY 1
)
SELECT t.track_id, lower(trim(t.coin_id)) AS coin_key, lower(trim(t.vs_currency)) AS vs_key, t.active,
       EXISTS (SELECT 1 FROM coins c WHERE c.coin_id = lower(trim(t.coin_id))) AS known,
       coalesce(f.n_responses, 0) AS n_responses, coalesce(f.n_ok, 0) AS n_ok, f.last_ok_at,
       coalesce(h.n, 0) AS n_history_rows, coalesce(h.n, 0) > 0 AS covered
FROM tracked_assets t
LEFT JOIN fetches f ON f.track_id = t.track_id
LEFT JOIN n_hist h ON h.coin_id = lower(trim(t.coin_id)) AND h.vs_currency = lower(trim(t.vs_currency))
