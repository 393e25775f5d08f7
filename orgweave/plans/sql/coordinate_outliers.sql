-- Address points over 20 km from the median point of their postal code.
WITH centres AS (
    SELECT code_postal, quantile_disc(lat, 0.5) AS mid_lat, quantile_disc(lon, 0.5) AS mid_lon
    FROM clean_addresses
    WHERE code_postal <> '00000'
    GROUP BY code_postal
)
SELECT code_postal, ban_key, lat, lon,
    2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(mid_lat::DOUBLE - lat::DOUBLE) / 2), 2)
        + cos(radians(lat::DOUBLE)) * cos(radians(mid_lat::DOUBLE))
        * pow(sin(radians(mid_lon::DOUBLE - lon::DOUBLE) / 2), 2)))) AS distance_m
FROM clean_addresses JOIN centres USING (code_postal)
WHERE distance_m > 20000
