-- The ten commonest terms for each beginning of two to five characters.
SELECT
    term[:size] AS prefix,
    (row_number() OVER (PARTITION BY term[:size] ORDER BY doc_count DESC, term))::INT AS suggestion_rank,
    term,
    doc_count
FROM (SELECT term, count(*) AS doc_count FROM search_index GROUP BY term), range(2, 6) AS sizes (size)
WHERE size <= length(term)
QUALIFY suggestion_rank <= 10
