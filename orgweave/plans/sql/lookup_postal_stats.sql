-- The answer to every request for an area's profile.
SELECT
    request_id,
    CASE
        WHEN NOT regexp_full_match(coalesce(argument, ''), '[0-9]{5}') THEN 400
        WHEN area.postal_code IS NULL THEN 404
        ELSE 200
    END AS http_status,
    CASE http_status WHEN 400 THEN 'INVALID_FORMAT' WHEN 404 THEN 'POSTAL_NOT_FOUND' END AS error,
    area.postal_code AS zone,
    total_entites,
    CASE http_status WHEN 200 THEN {
        'entreprises_pures': entreprises_pures,
        'associations': total_associations,
        'etablissements_fermes': etablissements_fermes
    } END AS repartition,
    CASE http_status WHEN 200 THEN {'code': top_naf_code, 'libelle': NULL::VARCHAR, 'count': top_naf_count}
    END AS top_naf
FROM distinct_requests LEFT JOIN postal_stats AS area ON argument = area.postal_code
WHERE endpoint = 'stats'
