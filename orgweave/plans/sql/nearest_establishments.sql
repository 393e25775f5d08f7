-- The five nearest open sites within a kilometre, which is less than 0.01 degrees of latitude.
WITH origins AS (
    SELECT siret, latitude AS lat, longitude AS lon
    FROM unique_records
    WHERE siret IN (SELECT argument FROM api_requests WHERE endpoint = 'siret')
),
pairs AS (
    SELECT origins.siret, other.siret AS neighbour_siret,
        2 * 6371000 * asin(sqrt(least(1,
            pow(sin(radians(latitude::DOUBLE - lat::DOUBLE) / 2), 2)
            + cos(radians(lat::DOUBLE)) * cos(radians(latitude::DOUBLE))
            * pow(sin(radians(longitude::DOUBLE - lon::DOUBLE) / 2), 2)))) AS distance_m
    FROM origins JOIN unique_records AS other ON latitude BETWEEN lat - 0.01 AND lat + 0.01
    WHERE status = 'open' AND other.siret <> origins.siret
)
SELECT
    siret,
    (row_number() OVER (PARTITION BY siret ORDER BY round(distance_m, 2), neighbour_siret))::INT
        AS neighbour_rank,
    neighbour_siret,
    distance_m
FROM pairs
WHERE distance_m <= 1000
QUALIFY neighbour_rank <= 5
