-- The first ten literal matches of every search that holds punctuation or an operator word.
SELECT
    request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY siret))::INT AS hit_rank,
    siret, name, city, is_association
FROM search_requests JOIN search_corpus ON contains(name, needle) OR contains(enseigne, needle)
WHERE kind = 'literal' AND coalesce(dept = wanted_dept, true) AND coalesce(postal_code = wanted_postal_code, true)
QUALIFY hit_rank <= 10
