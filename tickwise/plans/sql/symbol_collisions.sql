-- Tickers shared by two or more assets.
SELECT upper(trim(symbol)) AS symbol, count(DISTINCT coin_id) AS n_coins,
       list_sort(list(DISTINCT coin_id)) AS coin_ids
FROM coins
GROUP BY 1
HAVING count(DISTINCT coin_id) >= 2
