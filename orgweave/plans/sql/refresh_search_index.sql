-- The index entries that differ after the change feed.
SELECT
    term,
    siret,
    CASE WHEN older.doc_length IS NULL THEN 'insert' WHEN newer.doc_length IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    newer.name_count,
    newer.enseigne_count,
    newer.doc_length
FROM search_index AS older FULL JOIN rebuilt_search_index AS newer USING (term, siret)
WHERE [older.name_count, older.enseigne_count, older.doc_length]
    IS DISTINCT FROM [newer.name_count, newer.enseigne_count, newer.doc_length]
