-- Every document that matches a plain search, its score, and whether it passes the filters.
WITH asked AS (SELECT *, unnest(words) AS word FROM search_requests WHERE kind = 'plain'),
hits AS (
    SELECT word, siret, doc_length, sum(name_count + enseigne_count)::DOUBLE AS f,
        (count(*) OVER (PARTITION BY word))::DOUBLE AS holders
    FROM (SELECT DISTINCT word FROM asked) JOIN search_index ON term[:1] = word[:1] AND starts_with(term, word)
    GROUP BY word, siret, doc_length
),
totals AS (
    SELECT (SELECT count(*) FROM search_corpus) AS docs, sum(name_count + enseigne_count) AS all_terms
    FROM search_index
),
scored AS (
    SELECT request_id, wanted_dept, wanted_postal_code, siret,
        sum(
            greatest(ln((docs - holders + 0.5) / (holders + 0.5)), 0.000001)
            * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * doc_length / (all_terms / docs)))
        ) AS score
    FROM asked JOIN hits USING (word), totals
    GROUP BY request_id, wanted_dept, wanted_postal_code, siret, words
    HAVING count(*) = len(words)
)
SELECT request_id, siret, name, city, is_association, score,
    coalesce(dept = wanted_dept, true) AND coalesce(postal_code = wanted_postal_code, true) AS in_area
FROM scored JOIN search_corpus USING (siret)
