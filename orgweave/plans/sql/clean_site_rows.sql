-- The rows of the snapshot (without an update_id) and of the change feed, cleaned by the same rules.
WITH trimmed AS (
    SELECT
        * REPLACE (regexp_replace(siret, '[^0-9]', '', 'g') AS siret),
        coalesce(regexp_replace(numerovoieetablissement, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
            AS addr_num,
        coalesce(regexp_replace(indicerepetitionetablissement, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
            AS suffix,
        upper(regexp_replace(typevoieetablissement, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS spelled,
        coalesce(regexp_replace(codepostaletablissement, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS code
    FROM (SELECT * FROM establishments UNION ALL BY NAME SELECT DISTINCT ON (update_id) * FROM establishment_updates)
)
SELECT
    siret,
    siren,
    nullif(upper(trim(regexp_replace(denominationusuelleetablissement, '[\s\v\x85\pZ]+', ' ', 'g'))), '')
        AS name_etab,
    nullif(upper(trim(regexp_replace(enseigne1etablissement, '[\s\v\x85\pZ]+', ' ', 'g'))), '') AS enseigne,
    addr_num,
    upper(suffix) AS addr_rep,
    coalesce(word, spelled) AS addr_type,
    nullif(upper(trim(regexp_replace(libellevoieetablissement, '[\s\v\x85\pZ]+', ' ', 'g'))), '') AS addr_street,
    CASE WHEN regexp_full_match(code, '[0-9]{0,5}') THEN lpad(code, 5, '0') END AS postal_code,
    nullif(upper(trim(regexp_replace(libellecommuneetablissement, '[\s\v\x85\pZ]+', ' ', 'g'))), '') AS city,
    coalesce(regexp_replace(codecommuneetablissement, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS commune_id,
    nullif(upper(trim(regexp_replace(activiteprincipaleetablissement, '[\s\v\x85\pZ]+', ' ', 'g'))), '') AS naf,
    CASE etatadministratifetablissement WHEN 'A' THEN 'open' WHEN 'F' THEN 'closed' ELSE 'unknown' END AS status,
    concat(postal_code, '_', addr_num, addr_rep, '_', trim(concat(addr_type, ' ', addr_street))) AS ban_key,
    etablissementsiege,
    caractereemployeuretablissement,
    update_id,
    change_kind,
    changed_at
FROM trimmed LEFT JOIN street_type_words ON spelled = abbreviation
WHERE length(siret) = 14
