-- Each search with its kind, its words and its padded filters.
WITH trimmed AS (
    SELECT
        *,
        coalesce(regexp_replace(argument, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS text,
        regexp_replace(nullif(dept, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS dept_text,
        regexp_replace(nullif(postal_code, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS postal_text
    FROM distinct_requests
    WHERE endpoint = 'search'
)
SELECT
    request_id, argument, dept AS filter_dept,
    CASE
        WHEN text = '' THEN 'blank'
        WHEN NOT regexp_full_match(text, '[\pL\pM\pN\s\v\x85\pZ]+') THEN 'literal'
        WHEN list_has_any(regexp_split_to_array(text, '[\s\v\x85\pZ]+'), ['AND', 'OR', 'NOT']) THEN 'literal'
        ELSE 'plain'
    END AS kind,
    upper(text) AS needle,
    regexp_extract_all(strip_accents(lower(text)), '[\pL\pN]+') AS words,
    if(length(dept_text) < 2, lpad(dept_text, 2, '0'), dept_text) AS wanted_dept,
    if(length(postal_text) < 5, lpad(postal_text, 5, '0'), postal_text) AS wanted_postal_code
FROM trimmed
