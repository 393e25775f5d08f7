-- How each association was linked, or why it wasn't.
WITH declared AS (
    SELECT id_rna, count(siret) AS sirets, bool_or(siret[:9] IN (SELECT siren FROM clean_establishments)) AS known
    FROM clean_associations
    WHERE id_rna IS NOT NULL
    GROUP BY id_rna
)
SELECT
    id_rna,
    CASE
        WHEN bool_or(match_method = 'SIRET_EXACT') THEN 'siret_link'
        WHEN count(siret) > 0 THEN 'siren_link'
        WHEN sirets = 0 THEN 'no_siret'
        WHEN known THEN 'shadowed'
        ELSE 'unknown_unit'
    END AS outcome,
    count(DISTINCT siret) AS linked_sites
FROM declared LEFT JOIN link_associations USING (id_rna)
GROUP BY id_rna, sirets, known
