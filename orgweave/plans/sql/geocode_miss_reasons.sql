-- Site rows by department and by the first reason why their address doesn't match.
WITH reasons AS (
    SELECT
        coalesce(postal_code[:2], '') AS dept,
        CASE
            WHEN ban_key IN (SELECT ban_key FROM clean_addresses) THEN 'matched'
            WHEN coalesce(postal_code, '00000') = '00000' THEN 'no_postal_code'
            WHEN addr_street IS NULL THEN 'no_street'
            WHEN NOT EXISTS (SELECT 1 FROM clean_addresses WHERE code_postal = postal_code)
                THEN 'unknown_postal_code'
            WHEN NOT EXISTS (SELECT 1 FROM clean_addresses WHERE code_postal = postal_code AND nom_voie = street)
                THEN 'unknown_street'
            WHEN addr_num = '' THEN 'no_number'
            ELSE 'unknown_number'
        END AS reason
    FROM (SELECT *, trim(concat(addr_type, ' ', addr_street)) AS street FROM clean_establishments)
)
SELECT dept, reason, count(*) AS site_rows, count(*) / sum(count(*)) OVER (PARTITION BY dept) AS share
FROM reasons
GROUP BY dept, reason
