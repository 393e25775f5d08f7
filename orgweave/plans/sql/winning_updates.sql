-- Each siret's update that took effect last.
SELECT * FROM clean_site_rows
WHERE update_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY siret ORDER BY changed_at DESC, update_id DESC) = 1
