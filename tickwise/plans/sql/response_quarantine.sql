-- Responses that cannot be ingested, with the first reason that applies.
WITH r AS (
    SELECT *, CASE
        WHEN status_code <> 200 THEN 'http_error'
        WHEN body IS NULL THEN 'no_body'
        WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
        WHEN coalesce(json_type(body, '$.prices'), '') <> 'ARRAY'
          OR coalesce(json_type(body, '$.market_caps'), '') <> 'ARRAY'
          OR coalesce(json_type(body, '$.total_volumes'), '') <> 'ARRAY' THEN 'missing_list'
        WHEN json_array_length(body, '$.prices') = 0 AND json_array_length(body, '$.market_caps') = 0
         AND json_array_length(body, '$.total_volumes') = 0 THEN 'empty'
    END AS reason
    FROM chart_responses
)
SELECT response_id, coin_id, vs_currency, status_code, requested_at, reason FROM r WHERE reason IS NOT NULL
