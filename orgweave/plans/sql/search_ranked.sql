-- The ten best matches of every plain search.
SELECT
    request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, siret))::INT AS hit_rank,
    siret, name, city, is_association, score
FROM search_matches
WHERE in_area
QUALIFY hit_rank <= 10
