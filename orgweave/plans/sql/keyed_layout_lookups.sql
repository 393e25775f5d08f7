-- The number of unified rows for every requested key.
WITH sirets AS (
    SELECT argument FROM api_requests WHERE endpoint = 'siret' AND regexp_full_match(argument, '[0-9]{14}')
),
requested (key_kind, key_value) AS (
    SELECT 'siret', argument FROM sirets
    UNION SELECT 'siren', argument[:9] FROM sirets
    UNION SELECT 'postal_code', argument FROM api_requests
        WHERE endpoint IN ('stats', 'distribution') AND regexp_full_match(argument, '[0-9]{5}')
    UNION SELECT 'name', nullif(upper(trim(regexp_replace(argument, '[\s\v\x85\pZ]+', ' ', 'g'))), '')
        FROM api_requests WHERE endpoint = 'search'
),
stored AS (
    UNPIVOT (SELECT siret, siren, postal_code, name, status FROM unified_records)
    ON siret, siren, postal_code, name INTO NAME key_kind VALUE key_value
)
SELECT key_kind, key_value, count(status) AS row_count, count(*) FILTER (status = 'open') AS open_rows
FROM requested LEFT JOIN stored USING (key_kind, key_value)
WHERE key_value IS NOT NULL
GROUP BY key_kind, key_value
