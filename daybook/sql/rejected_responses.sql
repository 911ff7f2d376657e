-- Responses whose error list is non-empty.
SELECT response_id, venue, pair, fetched_at, CAST(json_extract(body, '$.error') AS VARCHAR[]) AS errors
FROM ohlc_responses WHERE coalesce(json_array_length(body, '$.error'), 0) > 0
