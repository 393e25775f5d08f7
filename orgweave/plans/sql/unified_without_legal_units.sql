-- The unified rows when there are no legal units.
SELECT
    siret, siren, coalesce(name_etab, enseigne) AS name, enseigne, NULL::VARCHAR AS categorie_entreprise,
    postal_code, status, id_rna, lat AS latitude, lon AS longitude
FROM clean_establishments
LEFT JOIN link_associations USING (siret)
LEFT JOIN clean_addresses USING (ban_key)
