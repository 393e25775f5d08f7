-- The registry at postal, department and national level.
WITH placed AS (
    SELECT *, unnest(['postal', 'dept', 'nation']) AS area_level,
        unnest([postal_code, postal_code[:2], 'all']) AS area_code
    FROM unique_records
    WHERE postal_code IS NOT NULL
),
leaders AS (
    SELECT area_level, area_code, list(naf ORDER BY n DESC, naf)[:3] AS activities
    FROM (SELECT area_level, area_code, naf, count(*) AS n FROM placed WHERE naf IS NOT NULL GROUP BY ALL)
    GROUP BY area_level, area_code
)
SELECT
    area_level,
    area_code,
    count(*) AS sites,
    count(*) FILTER (status = 'open') AS open_sites,
    count(*) FILTER (is_association) AS association_sites,
    count(latitude) AS located_sites,
    count(DISTINCT siren) AS unit_count,
    coalesce(activities, []) AS top_activities
FROM placed LEFT JOIN leaders USING (area_level, area_code)
GROUP BY area_level, area_code, activities
