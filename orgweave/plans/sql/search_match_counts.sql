-- The number of matches of every plain search, before and after its filters.
SELECT
    request_id,
    len(words)::INT AS word_count,
    count(siret) AS all_matches,
    count(*) FILTER (in_area) AS filtered_matches,
    count(*) FILTER (in_area AND is_association) AS association_matches
FROM search_requests LEFT JOIN search_matches USING (request_id)
WHERE kind = 'plain'
GROUP BY request_id, words
