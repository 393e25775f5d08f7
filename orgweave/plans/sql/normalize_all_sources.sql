-- Rows read, written and dropped by the cleaning phase.
SELECT registry, rows_read, rows_written, rows_read - rows_written AS rows_dropped, rows_with_siret
FROM (
    SELECT 'establishments', (SELECT count(*) FROM establishments), count(*), count(siret)
    FROM clean_establishments
    UNION ALL
    SELECT 'associations', (SELECT count(*) FROM associations), count(*), count(siret) FROM clean_associations
    UNION ALL
    SELECT 'addresses', (SELECT count(*) FROM addresses), count(*), NULL FROM clean_addresses
) AS counts (registry, rows_read, rows_written, rows_with_siret)
