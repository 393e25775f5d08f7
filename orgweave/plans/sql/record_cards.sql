-- Every site's display card.
SELECT
    siret, name,
    CASE status WHEN 'open' THEN 'ACTIF' WHEN 'closed' THEN 'FERMÉ' ELSE status END AS status_label,
    nullif(concat_ws(' ', nullif(addr_num, ''), nullif(addr_type, ''), addr_street), '') AS address_line,
    postal_code, city, id_rna, is_ban_validated,
    total_entites AS area_total,
    top_naf_code AS area_top_naf
FROM unique_records LEFT JOIN postal_stats USING (postal_code)
