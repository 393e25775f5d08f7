-- The raw rows that cleaning drops, with their reasons.
SELECT 'establishments' AS registry, if(siret IS NULL, 'missing_siret', 'invalid_siret') AS reason,
    siret AS raw_value
FROM establishments
WHERE siret IS NULL OR length(regexp_replace(siret, '[^0-9]', '', 'g')) <> 14
UNION ALL
SELECT 'legal_units', 'missing_siren', denominationunitelegale FROM legal_units WHERE siren IS NULL
UNION ALL
SELECT 'addresses', if(missing, 'missing_coordinates', 'coordinates_out_of_range'), nom_voie
FROM (SELECT *, coalesce(isnan(abs(lat) + abs(lon)), true) AS missing FROM addresses)
WHERE missing OR abs(lat) > 90 OR abs(lon) > 180
