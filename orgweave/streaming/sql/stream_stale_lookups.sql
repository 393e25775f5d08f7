-- Each lookup with the changes made to its site in the 168 hours up to it.
SELECT DISTINCT request_id, update_id, argument AS siret, change_kind, changed_at, requested_at
FROM api_requests
JOIN establishment_updates AS feed ON argument = regexp_replace(feed.siret, '[^0-9]', '', 'g')
WHERE endpoint = 'siret' AND length(argument) = 14
    AND changed_at BETWEEN requested_at - INTERVAL 168 HOURS AND requested_at
