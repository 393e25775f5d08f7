-- The answer to every site lookup.
SELECT
    request_id,
    argument,
    CASE
        WHEN NOT regexp_full_match(coalesce(argument, ''), '[0-9]{14}') THEN 400
        WHEN siret IS NULL THEN 404
        ELSE 200
    END AS http_status,
    CASE http_status WHEN 400 THEN 'INVALID_FORMAT' WHEN 404 THEN 'Siret not found' END AS error,
    document.*
FROM distinct_requests LEFT JOIN export_record_documents AS document ON argument = siret
WHERE endpoint = 'siret'
