-- The answer to every request for an area's compact profile.
SELECT
    request_id,
    CASE
        WHEN NOT regexp_full_match(coalesce(argument, ''), '[0-9]{5}') THEN 400
        WHEN area.postal_code IS NULL THEN 404
        ELSE 200
    END AS http_status,
    CASE http_status WHEN 400 THEN 'INVALID_FORMAT' WHEN 404 THEN 'POSTAL_NOT_FOUND' END AS error,
    area.postal_code,
    total_entites AS total_active_companies,
    total_associations,
    top_naf_code AS top_activity
FROM distinct_requests LEFT JOIN postal_stats AS area ON argument = area.postal_code
WHERE endpoint = 'distribution'
