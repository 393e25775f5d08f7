-- Addresses of ten or more organisations.
SELECT
    ban_key,
    count(DISTINCT siren) AS unit_count,
    count(DISTINCT siret) AS site_count,
    count(DISTINCT siret) FILTER (status = 'open') AS open_sites,
    first(naf ORDER BY naf_sites DESC, naf) FILTER (naf IS NOT NULL) AS top_naf
FROM (
    SELECT *, count(DISTINCT siret) OVER (PARTITION BY ban_key, naf) AS naf_sites
    FROM clean_establishments
    WHERE addr_num <> '' AND addr_street IS NOT NULL AND postal_code <> '00000'
)
GROUP BY ban_key
HAVING unit_count >= 10
