-- One row per term and document that holds it.
WITH tokenised AS (
    SELECT
        siret,
        regexp_extract_all(strip_accents(lower(name)), '[\pL\pN]+') AS in_name,
        regexp_extract_all(strip_accents(lower(enseigne)), '[\pL\pN]+') AS in_sign,
        (len(in_name) + len(in_sign))::INT AS doc_length
    FROM search_corpus
),
occurrences AS (
    SELECT siret, doc_length, unnest(in_name) AS term, true AS of_name FROM tokenised
    UNION ALL SELECT siret, doc_length, unnest(in_sign), false FROM tokenised
)
SELECT term, siret, (count(*) FILTER (of_name))::INT AS name_count,
    (count(*) FILTER (NOT of_name))::INT AS enseigne_count, doc_length
FROM occurrences
GROUP BY term, siret, doc_length
