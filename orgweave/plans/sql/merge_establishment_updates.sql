-- The clean establishments after the change feed.
SELECT *, NULL::BIGINT AS last_update_id FROM clean_establishments ANTI JOIN winning_updates USING (siret)
UNION ALL
SELECT * EXCLUDE (change_kind, changed_at) FROM winning_updates WHERE change_kind <> 'delete'
