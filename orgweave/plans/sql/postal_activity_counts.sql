-- The activities of each postal code, ranked by frequency.
SELECT postal_code, naf, count(*) AS row_count,
    (row_number() OVER (PARTITION BY postal_code ORDER BY count(*) DESC, naf))::INT AS activity_rank
FROM unified_records
WHERE postal_code IS NOT NULL AND naf IS NOT NULL
GROUP BY postal_code, naf
