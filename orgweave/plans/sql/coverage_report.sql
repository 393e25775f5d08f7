-- How much of the unified table is linked and geocoded.
SELECT *, row_count / nullif((SELECT count(*) FROM unified_records), 0) AS share
FROM (
    SELECT 'total' AS metric, count(*) AS row_count, count(DISTINCT siret) AS site_count FROM unified_records
    UNION ALL SELECT 'with_association', count(*), count(DISTINCT siret)
        FROM unified_records WHERE id_rna IS NOT NULL
    UNION ALL SELECT 'with_coordinates', count(*), count(DISTINCT siret)
        FROM unified_records WHERE latitude IS NOT NULL
    UNION ALL SELECT 'SIRET_EXACT', count(*), count(DISTINCT siret)
        FROM unified_records WHERE rna_match_method = 'SIRET_EXACT'
    UNION ALL SELECT 'SIREN_EXACT', count(*), count(DISTINCT siret)
        FROM unified_records WHERE rna_match_method = 'SIREN_EXACT'
)
