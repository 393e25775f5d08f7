-- The closest known street to each street that its postal code doesn't have.
WITH known AS (SELECT DISTINCT postal_code, street AS candidate FROM harmonised_points),
used AS (
    SELECT
        postal_code,
        trim(regexp_replace(strip_accents(lower(concat(addr_type, ' ', addr_street))), '[^\pL\pN]+', ' ', 'g'))
            AS street,
        count(*) AS site_rows
    FROM clean_establishments
    WHERE addr_street IS NOT NULL AND postal_code <> '00000'
    GROUP BY ALL
),
unknown AS (
    SELECT * FROM used ANTI JOIN known ON used.postal_code = known.postal_code AND street = candidate
    WHERE street <> ''
),
texts AS (SELECT street AS text FROM unknown UNION SELECT candidate FROM known),
-- levenshtein counts bytes, so letters beyond ASCII are swapped for capitals, which folded text lacks.
alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM (SELECT unnest(regexp_extract_all(text, '[^ -~]')) AS letter FROM texts)
),
closest AS (
    SELECT postal_code, street, candidate,
        levenshtein(translate(street, wide, narrow), translate(candidate, wide, narrow))::INT AS distance
    FROM unknown JOIN known USING (postal_code), alphabet
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY postal_code, street ORDER BY distance, candidate) = 1
)
SELECT postal_code, street, site_rows, candidate AS matched_street, distance
FROM unknown LEFT JOIN closest USING (postal_code, street)
