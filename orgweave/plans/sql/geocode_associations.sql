-- Each association's coordinates from its own address, or else from a linked site.
WITH offers AS (
    SELECT id_rna, 1 AS step, lat AS latitude, lon AS longitude
    FROM clean_associations JOIN clean_addresses USING (ban_key)
    WHERE adrs_libvoie IS NOT NULL AND adrs_codepostal <> '00000'
    UNION ALL SELECT id_rna, 2, latitude, longitude FROM unified_records WHERE latitude IS NOT NULL
    UNION ALL SELECT id_rna, 3, NULL, NULL FROM clean_associations
)
SELECT id_rna, ['own_address', 'linked_site', 'none'][step] AS origin, latitude, longitude
FROM offers
WHERE id_rna IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_rna ORDER BY step, latitude, longitude) = 1
