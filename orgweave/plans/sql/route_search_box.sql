-- What each text typed into the search box is.
WITH typed AS (
    SELECT
        request_id,
        coalesce(regexp_replace(argument, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS query,
        regexp_replace(dept, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS dept
    FROM distinct_requests
    WHERE endpoint = 'search_box'
)
SELECT
    request_id,
    query,
    CASE
        WHEN length(query) < 2 THEN 'too_short'
        WHEN regexp_full_match(query, '[0-9]+') THEN if(length(query) = 14, 'siret', 'invalid')
        ELSE 'text'
    END AS route,
    CASE WHEN route = 'text' THEN if(length(dept) = 5, dept[:2], nullif(dept, '')) END AS dept_filter
FROM typed
