-- Counts of organisations and the most frequent activity per postal code.
WITH counts AS (
    SELECT
        postal_code,
        count(*) AS total_entites,
        count(*) FILTER (is_association) AS total_associations,
        count(*) FILTER (NOT is_association) AS entreprises_pures,
        count(*) FILTER (status = 'closed') AS etablissements_fermes
    FROM unified_records
    WHERE postal_code IS NOT NULL
    GROUP BY postal_code
)
SELECT counts.*, naf AS top_naf_code, row_count AS top_naf_count
FROM counts LEFT JOIN (SELECT * FROM postal_activity_counts WHERE activity_rank = 1) USING (postal_code)
