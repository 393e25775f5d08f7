-- Each raw spelling of a street type, its full word and its frequency.
WITH spellings AS (
    SELECT raw_type, upper(regexp_replace(raw_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS spelled
    FROM (
        SELECT typevoieetablissement AS raw_type FROM establishments
        UNION ALL SELECT adrs_typevoie FROM associations
    )
    WHERE raw_type IS NOT NULL
)
SELECT raw_type, coalesce(word, spelled) AS street_type, count(*) AS row_count
FROM spellings LEFT JOIN street_type_words ON spelled = abbreviation
GROUP BY ALL
