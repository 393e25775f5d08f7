-- The nested response to every search.
WITH listed AS (
    SELECT request_id,
        list({'siret': siret, 'name': name, 'address_city': city, 'is_association': is_association}
            ORDER BY hit_rank) AS hits
    FROM (SELECT * EXCLUDE (score) FROM search_ranked UNION ALL SELECT * FROM search_substring)
    GROUP BY request_id
)
SELECT
    request_id,
    if(kind = 'blank', 400, 200) AS http_status,
    if(kind = 'blank', 'INVALID_FORMAT', NULL) AS error,
    argument AS query,
    filter_dept,
    if(kind = 'blank', NULL, coalesce(len(hits), 0))::INT AS result_count,
    if(kind = 'blank', NULL, coalesce(hits, [])) AS results
FROM search_requests LEFT JOIN listed USING (request_id)
