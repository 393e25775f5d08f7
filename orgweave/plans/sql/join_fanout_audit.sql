-- The sirets with several unified rows, and the matches behind them.
WITH repeated AS (SELECT siret, count(*) AS unified_rows FROM unified_records GROUP BY siret HAVING count(*) > 1)
SELECT
    siret,
    unified_rows,
    count(*) AS site_rows,
    coalesce(max(links), 0) AS link_rows,
    coalesce(max(units), 0) AS unit_matches,
    coalesce(max(points), 0) AS address_matches
FROM repeated
JOIN clean_establishments USING (siret)
LEFT JOIN (SELECT siret, count(*) AS links FROM link_associations GROUP BY siret) USING (siret)
LEFT JOIN (SELECT siren, count(*) AS units FROM legal_unit_names GROUP BY siren) USING (siren)
LEFT JOIN (SELECT ban_key, count(*) AS points FROM clean_addresses GROUP BY ban_key) USING (ban_key)
GROUP BY siret, unified_rows
