-- The ways in which each siren's sites and legal unit don't fit together.
WITH sites AS (
    SELECT siren, count(DISTINCT siret) AS sirets, count(DISTINCT siret) FILTER (etablissementsiege) AS heads,
        bool_or(siret[:9] <> siren) AS mismatched
    FROM clean_establishments
    WHERE siren IS NOT NULL
    GROUP BY siren
),
units AS (SELECT siren, count(*) AS n FROM legal_units WHERE siren IS NOT NULL GROUP BY siren)
SELECT siren, issue, coalesce(sirets, 0) AS site_count, coalesce(n, 0) AS unit_rows
FROM (
    SELECT *, unnest([
        CASE WHEN n IS NULL THEN 'no_unit' END,
        CASE WHEN sirets IS NULL THEN 'no_site' END,
        CASE WHEN n > 1 THEN 'repeated_unit' END,
        CASE WHEN mismatched THEN 'prefix_mismatch' END,
        CASE WHEN heads = 0 THEN 'no_head_office' END,
        CASE WHEN heads > 1 THEN 'several_head_offices' END
    ]) AS issue
    FROM sites FULL JOIN units USING (siren)
)
WHERE issue IS NOT NULL
