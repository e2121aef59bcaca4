-- Series instants with differing loads, and the largest difference from the current price.
WITH loads AS (
    SELECT *, CASE WHEN isnan(price) THEN NULL ELSE price END AS p FROM market_history
), cur AS (CURRENT_HISTORY), found AS (
    SELECT coin_id, vs_currency, "timestamp", count(DISTINCT load_id) AS n_loads, count(DISTINCT row(price, market_cap, volume)) AS n_versions,
           arg_min(row(price), row(loaded_at, load_id))[1] AS first_price
    FROM loads GROUP BY 1, 2, 3 HAVING count(DISTINCT row(price, market_cap, volume)) > 1
)
SELECT f.coin_id, f.vs_currency, f."timestamp", n_loads, n_versions, any_value(first_price), any_value(c.price), max(CASE WHEN c.price <> 0 THEN abs(p - c.price) / abs(c.price) END)
FROM found f JOIN loads USING (coin_id, vs_currency, "timestamp") JOIN cur c USING (coin_id, vs_currency, "timestamp")
GROUP BY f.coin_id, f.vs_currency, f."timestamp", n_loads, n_versions
