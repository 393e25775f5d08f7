-- The validation report with its default thresholds.
WITH area AS (SELECT * FROM postal_stats WHERE postal_code = '75013'),
at_least (check_name, observed, threshold) AS (
    SELECT 'unified_rows', count(*), 1000000 FROM unified_records
    UNION ALL SELECT 'postal_codes', count(DISTINCT postal_code), 5000 FROM unified_records
    UNION ALL SELECT 'association_rows', count(id_rna), 100000 FROM unified_records
    UNION ALL SELECT 'located_rows', count(latitude), 5000000 FROM unified_records
    UNION ALL SELECT 'stats_rows', count(*), 5000 FROM postal_stats
    UNION ALL SELECT 'link_rows', count(*), 100000 FROM link_associations
    UNION ALL SELECT 'search_rows', count(*), 1000000 FROM search_corpus
    UNION ALL SELECT 'search_hits', least(count(DISTINCT siret), 10), 0
        FROM search_corpus JOIN search_index USING (siret) WHERE dept = '69' AND term LIKE 'boulangerie%'
    UNION ALL SELECT 'area_total', coalesce(max(total_entites), 0), 0 FROM area
    UNION ALL SELECT 'area_associations', coalesce(max(total_associations), 0), 0 FROM area
    UNION ALL SELECT 'area_top_activity', coalesce(max(top_naf_count), 0), 0 FROM area
),
checks AS (
    SELECT check_name, observed, threshold::BIGINT AS threshold, observed > threshold AS passed FROM at_least
    UNION ALL SELECT 'absent_siret', count(*), 0, count(*) = 0 FROM unified_records WHERE siret = '99999999900000'
    UNION ALL SELECT 'known_records', count(*), 0, count(*) = 0 FROM check_known_records WHERE outcome = 'fail'
)
SELECT * FROM checks
UNION ALL SELECT 'overall', count(*), 0, count(*) = 0 FROM checks WHERE NOT passed
