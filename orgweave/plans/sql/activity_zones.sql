-- Dense grid cells, joined into zones where they touch.
WITH RECURSIVE cells AS (
    SELECT floor(100 * latitude::DOUBLE)::INT AS cell_y, floor(100 * longitude::DOUBLE)::INT AS cell_x,
        count(*) AS sites
    FROM unique_records
    WHERE status = 'open' AND latitude IS NOT NULL
    GROUP BY ALL
    HAVING sites >= 3
),
reached (y, x, root) AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] FROM cells
    UNION
    SELECT cell_y, cell_x, root
    FROM reached, range(-1, 2) AS ups (up), range(-1, 2) AS alongs (along), cells
    WHERE cell_y = y + up AND cell_x = x + along AND root < [cell_y, cell_x]
)
SELECT
    cell_y, cell_x, sites, root[1] AS zone_y, root[2] AS zone_x,
    count(*) OVER (PARTITION BY root) AS zone_cells,
    (sum(sites) OVER (PARTITION BY root))::BIGINT AS zone_sites
FROM cells JOIN (SELECT y, x, min(root) AS root FROM reached GROUP BY y, x) ON cell_y = y AND cell_x = x
