-- The closest term to every searched word that begins none.
WITH vocabulary AS (SELECT term, count(*) AS doc_count FROM search_index GROUP BY term),
unknown AS (
    SELECT word, count(DISTINCT request_id) AS request_count
    FROM (SELECT request_id, unnest(words) AS word FROM search_requests WHERE kind = 'plain')
    WHERE length(word) >= 4 AND NOT EXISTS (SELECT 1 FROM vocabulary WHERE starts_with(term, word))
    GROUP BY word
),
texts AS (SELECT word AS text FROM unknown UNION SELECT term FROM vocabulary),
-- levenshtein counts bytes, so letters beyond ASCII are swapped for capitals, which folded text lacks.
alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM (SELECT unnest(regexp_extract_all(text, '[^ -~]')) AS letter FROM texts)
),
closest AS (
    SELECT word, term, levenshtein(translate(word, wide, narrow), translate(term, wide, narrow))::INT AS distance
    FROM unknown, vocabulary, alphabet
    WHERE abs(length(word) - length(term)) <= 2 AND distance <= 2
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY distance, doc_count DESC, term) = 1
)
SELECT word, request_count, term AS suggestion, distance FROM unknown LEFT JOIN closest USING (word)
