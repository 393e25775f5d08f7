-- Located sites per Web Mercator tile at zooms 5 to 16.
SELECT
    zoom::INT AS zoom,
    least(floor(2 ** zoom * (longitude::DOUBLE + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
    floor(2 ** zoom * (1 - asinh(tan(radians(latitude::DOUBLE))) / pi()) / 2)::INT AS tile_y,
    count(*) AS sites,
    count(*) FILTER (status = 'open') AS open_sites,
    count(*) FILTER (is_association) AS association_sites
FROM unique_records, range(5, 17) AS zooms (zoom)
WHERE latitude BETWEEN -85 AND 85
GROUP BY ALL
