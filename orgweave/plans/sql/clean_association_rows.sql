-- Cleaned associations, each with its trimmed former id.
WITH trimmed AS (
    SELECT
        *,
        regexp_replace(siret, '[^0-9]', '', 'g') AS digits,
        coalesce(regexp_replace(adrs_numvoie, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS house,
        upper(regexp_replace(adrs_repetition, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS suffix,
        upper(regexp_replace(adrs_typevoie, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS spelled,
        nullif(upper(trim(regexp_replace(adrs_libvoie, '[\s\v\x85\pZ]+', ' ', 'g'))), '') AS street,
        coalesce(regexp_replace(adrs_codepostal, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS code,
        CASE WHEN regexp_full_match(code, '[0-9]{0,5}') THEN lpad(code, 5, '0') END AS postal_code,
        CASE WHEN regexp_full_match(date_publi, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(date_publi AS DATE) END AS published
    FROM associations
)
SELECT
    regexp_replace(id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS id_rna,
    CASE WHEN length(digits) = 14 THEN digits END AS siret,
    nullif(upper(trim(regexp_replace(titre, '[\s\v\x85\pZ]+', ' ', 'g'))), '') AS titre_clean,
    CASE WHEN published BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN published END AS date_publi,
    house AS adrs_numvoie,
    coalesce(word, spelled) AS adrs_typevoie,
    street AS adrs_libvoie,
    postal_code AS adrs_codepostal,
    adrs_libcommune,
    nature,
    concat(postal_code, '_', house, suffix, '_', trim(concat(coalesce(word, spelled), ' ', street))) AS ban_key,
    regexp_replace(id_ex, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS id_ex
FROM trimmed LEFT JOIN street_type_words ON spelled = abbreviation
