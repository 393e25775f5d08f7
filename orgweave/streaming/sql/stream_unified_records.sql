-- The first unified row of each site row, taken alone.
WITH sites AS MATERIALIZED (SELECT *, row_number() OVER () AS site_row FROM clean_establishments),
declared AS (SELECT * FROM clean_associations WHERE id_rna IS NOT NULL),
links AS (
    SELECT site_row, id_rna, 1 AS tier FROM sites JOIN declared USING (siret)
    UNION ALL SELECT site_row, id_rna, 2 FROM sites JOIN declared ON siren = declared.siret[:9]
)
SELECT
    siret, siren,
    coalesce(name_etab, sites.enseigne, nom_ul) AS name,
    coalesce(sites.enseigne, nom_ul) AS enseigne,
    postal_code, naf, status, id_rna,
    ['SIRET_EXACT', 'SIREN_EXACT'][tier] AS rna_match_method,
    lat AS latitude,
    lon AS longitude,
    lat IS NOT NULL AS is_ban_validated
FROM sites
LEFT JOIN legal_unit_names USING (siren)
LEFT JOIN links USING (site_row)
LEFT JOIN clean_addresses USING (ban_key)
QUALIFY row_number() OVER (PARTITION BY site_row ORDER BY tier, id_rna, lat, lon, nom_ul) = 1
