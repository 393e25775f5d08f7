-- The validity periods of each site's tracked columns.
WITH events AS (
    SELECT *, if(change_kind = 'delete', NULL, [name_etab, enseigne, ban_key, naf, status]) AS state
    FROM clean_site_rows
    QUALIFY row_number() OVER (
        PARTITION BY siret, changed_at ORDER BY update_id DESC, name_etab, enseigne, ban_key, naf, status
    ) = 1
),
changes AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY siret ORDER BY changed_at NULLS FIRST)
),
ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY siret ORDER BY changed_at NULLS FIRST) AS valid_to FROM changes
)
SELECT
    siret,
    (row_number() OVER (PARTITION BY siret ORDER BY changed_at NULLS FIRST))::INT AS version,
    changed_at AS valid_from, valid_to, name_etab, enseigne, ban_key, naf, status
FROM ended
WHERE state IS NOT NULL
