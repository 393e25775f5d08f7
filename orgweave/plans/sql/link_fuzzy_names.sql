-- Each unlinked site's unlinked association with the most similar title in its postal code.
WITH sites AS (
    SELECT siret, postal_code, trim(regexp_replace(strip_accents(lower(name)), '[^\pL\pN]+', ' ', 'g')) AS own
    FROM unique_records
    WHERE id_rna IS NULL AND postal_code <> '00000'
),
titles AS (
    SELECT id_rna, adrs_codepostal AS postal_code,
        trim(regexp_replace(strip_accents(lower(titre_clean)), '[^\pL\pN]+', ' ', 'g')) AS title
    FROM unlinked_associations
),
texts AS (SELECT own AS text FROM sites UNION SELECT title FROM titles),
-- levenshtein counts bytes, so letters beyond ASCII are swapped for capitals, which folded text lacks.
alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM (SELECT unnest(regexp_extract_all(text, '[^ -~]')) AS letter FROM texts)
),
pairs AS (
    SELECT siret, id_rna, greatest(length(own), length(title)) AS longer,
        levenshtein(translate(own, wide, narrow), translate(title, wide, narrow)) AS edits
    FROM sites JOIN titles USING (postal_code), alphabet
    WHERE own <> '' AND title <> '' AND 10 * abs(length(own) - length(title)) <= longer
)
SELECT siret, id_rna, 1 - edits / longer AS match_score, 'FUZZY_NAME_CP' AS match_method
FROM pairs
WHERE 10 * edits <= longer
QUALIFY row_number() OVER (PARTITION BY siret ORDER BY match_score DESC, id_rna) = 1
