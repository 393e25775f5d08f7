-- Whole percentages per postal code, halves rounded up.
SELECT
    postal_code,
    total_entites,
    floor(100 * entreprises_pures / total_entites + 0.5)::INT AS pct_companies,
    floor(100 * total_associations / total_entites + 0.5)::INT AS pct_associations,
    floor(100 * etablissements_fermes / total_entites + 0.5)::INT AS pct_closed
FROM postal_stats
