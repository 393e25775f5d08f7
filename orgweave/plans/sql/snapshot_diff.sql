-- The sites whose rows differ after the change feed.
WITH newer AS (SELECT * EXCLUDE (last_update_id) FROM merge_establishment_updates),
differing AS (
    SELECT siret FROM (SELECT * FROM clean_establishments EXCEPT SELECT * FROM newer)
    UNION SELECT siret FROM (SELECT * FROM newer EXCEPT SELECT * FROM clean_establishments)
),
sides AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT *, 'removed' AS side FROM clean_establishments UNION ALL SELECT *, 'added' FROM newer)
    WHERE siret IN (SELECT siret FROM differing)
),
one_sided AS (
    SELECT DISTINCT siret, field
    FROM sides UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (siret, side))))
    GROUP BY siret, field, value
    HAVING count(DISTINCT side) = 1
)
SELECT siret, change, if(change = 'changed', coalesce(fields, []), []) AS changed_columns
FROM (SELECT siret, if(count(DISTINCT side) = 2, 'changed', min(side)) AS change FROM sides GROUP BY siret)
LEFT JOIN (SELECT siret, list(field ORDER BY field) AS fields FROM one_sided GROUP BY siret) USING (siret)
