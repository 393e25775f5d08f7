-- Address keys at several points, with the diagonal of the box around them.
WITH boxes AS (
    SELECT ban_key, count(*) AS row_count, count(DISTINCT (lat, lon)) AS point_count,
        min(lat) AS south, min(lon) AS west, max(lat) AS north, max(lon) AS east
    FROM clean_addresses
    GROUP BY ban_key
)
SELECT ban_key, row_count, point_count,
    2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(north::DOUBLE - south::DOUBLE) / 2), 2)
        + cos(radians(south::DOUBLE)) * cos(radians(north::DOUBLE))
        * pow(sin(radians(east::DOUBLE - west::DOUBLE) / 2), 2)))) AS spread_m
FROM boxes
WHERE point_count > 1
