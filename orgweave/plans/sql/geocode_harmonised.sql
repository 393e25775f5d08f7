-- Each site's coordinates by its exact key, or else by its harmonised address.
SELECT
    siret,
    CASE WHEN is_ban_validated THEN 'exact' WHEN lat IS NOT NULL THEN 'harmonised' ELSE 'none' END AS method,
    if(is_ban_validated, site.latitude, lat) AS latitude,
    if(is_ban_validated, site.longitude, lon) AS longitude
FROM harmonised_sites AS site
LEFT JOIN harmonised_points AS point
    ON site.postal_code = point.postal_code AND site.street = point.street
    AND ltrim(addr_num, '0') = ltrim(numero, '0') AND addr_rep[:1] = rep[:1]
QUALIFY row_number() OVER (PARTITION BY siret ORDER BY lat, lon) = 1
