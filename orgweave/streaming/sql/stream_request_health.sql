-- Requests, malformed requests and slow answers per endpoint and UTC hour.
SELECT
    to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS window_start,
    endpoint,
    count(*) AS requests,
    count(*) FILTER (CASE
        WHEN endpoint = 'siret' THEN NOT regexp_full_match(text, '[0-9]{14}')
        WHEN endpoint IN ('stats', 'distribution') THEN NOT regexp_full_match(text, '[0-9]{5}')
        WHEN endpoint = 'search' THEN regexp_full_match(text, '[\s\v\x85\pZ]*')
    END) AS malformed,
    count(*) FILTER (duration_ms > 500 AND NOT isnan(duration_ms)) AS slow
FROM (SELECT *, coalesce(argument, '') AS text FROM distinct_requests)
GROUP BY ALL
