-- Row and key counts of the six published tables.
SELECT 'legal_unit_names' AS table_name, count(*) AS row_count, count(DISTINCT siren) AS key_count
FROM legal_unit_names
UNION ALL SELECT 'link_associations', count(*), count(DISTINCT siret) FROM link_associations
UNION ALL SELECT 'unified_records', count(*), count(DISTINCT siret) FROM unified_records
UNION ALL SELECT 'postal_stats', count(*), count(DISTINCT postal_code) FROM postal_stats
UNION ALL SELECT 'search_corpus', count(*), count(DISTINCT siret) FROM search_corpus
UNION ALL SELECT 'search_index', count(*), count(DISTINCT term) FROM search_index
