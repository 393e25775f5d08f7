-- Each site at its address, the nearest number, the middle of its street or that of its postal code.
WITH lost AS (
    SELECT siret, postal_code, street, addr_num
    FROM harmonised_sites
    WHERE siret IN (SELECT siret FROM geocode_harmonised WHERE method = 'none')
),
neighbours AS (
    SELECT siret, lat, lon
    FROM lost JOIN harmonised_points USING (postal_code, street)
    WHERE regexp_full_match(addr_num, '[0-9]{1,5}') AND regexp_full_match(numero, '[0-9]{1,5}')
    QUALIFY row_number() OVER (
        PARTITION BY siret ORDER BY abs(addr_num::INT - numero::INT), numero::INT, lat, lon
    ) = 1
),
streets AS (
    SELECT postal_code, street, quantile_disc(lat, 0.5) AS lat, quantile_disc(lon, 0.5) AS lon
    FROM harmonised_points
    GROUP BY postal_code, street
),
areas AS (
    SELECT postal_code, quantile_disc(lat, 0.5) AS lat, quantile_disc(lon, 0.5) AS lon
    FROM harmonised_points
    GROUP BY postal_code
),
offers AS (
    SELECT siret, if(method = 'none', 5, 1) AS step, latitude, longitude FROM geocode_harmonised
    UNION ALL SELECT siret, 2, lat, lon FROM neighbours
    UNION ALL SELECT siret, 3, lat, lon FROM lost JOIN streets USING (postal_code, street)
    UNION ALL SELECT siret, 4, lat, lon FROM lost JOIN areas USING (postal_code)
)
SELECT siret, ['address', 'neighbour', 'street', 'postal', 'none'][step] AS geo_level, latitude, longitude
FROM offers
QUALIFY step = min(step) OVER (PARTITION BY siret)
