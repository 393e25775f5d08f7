-- The profile of every text column of the raw registries.
WITH cells AS (
    SELECT 'establishments' AS table_name, column_name, value
    FROM establishments UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (etablissementsiege))))
    UNION ALL
    SELECT 'legal_units' AS table_name, column_name, value
    FROM legal_units UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'associations' AS table_name, column_name, value
    FROM associations UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'addresses' AS table_name, column_name, value
    FROM addresses UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (lat, lon))))
),
counted AS (SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    table_name,
    column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
    sum(if(regexp_full_match(value, '[\s\v\x85\pZ]*'), n, 0))::BIGINT AS blank_count,
    count(value) AS distinct_count,
    max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_count
FROM counted
GROUP BY table_name, column_name
