-- The latest state of every changed site.
SELECT
    siret, update_id, changed_at,
    change_kind = 'delete' AS is_deleted,
    if(is_deleted, NULL, name_etab) AS name_etab,
    if(is_deleted, NULL, enseigne) AS enseigne,
    if(is_deleted, NULL, postal_code) AS postal_code,
    if(is_deleted, NULL, naf) AS naf,
    if(is_deleted, NULL, status) AS status,
    if(is_deleted, NULL, ban_key) AS ban_key
FROM winning_updates
