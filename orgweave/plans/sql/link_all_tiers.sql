-- Each site's links from the first tier that has any.
SELECT * FROM (
    SELECT siret, id_rna, if(match_method = 'SIRET_EXACT', 1, 2) AS tier, match_method FROM link_associations
    UNION SELECT siret, id_rna, 3, match_method FROM link_fuzzy_names
    UNION SELECT siret, id_rna, 4, match_method FROM link_by_address
)
QUALIFY tier = min(tier) OVER (PARTITION BY siret)
