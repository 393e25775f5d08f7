-- Every combination of a site row with its unit rows, links and address points.
SELECT
    site.siret, site.siren,
    coalesce(name_etab, site.enseigne, nom_ul) AS name,
    coalesce(site.enseigne, nom_ul) AS enseigne,
    addr_num, addr_rep, addr_type, addr_street, postal_code, city, commune_id, naf, status,
    categorieentreprise AS categorie_entreprise,
    site.ban_key, etablissementsiege, caractereemployeuretablissement, id_rna,
    date_publi AS date_publication_jo,
    id_rna IS NOT NULL AS is_association,
    nature AS asso_nature,
    match_score AS rna_match_score,
    match_method AS rna_match_method,
    lat AS latitude,
    lon AS longitude,
    if(lat IS NULL, NULL, 1.0::DOUBLE) AS geo_score,
    lat IS NOT NULL AS is_ban_validated
FROM clean_establishments AS site
LEFT JOIN legal_unit_names USING (siren)
LEFT JOIN link_associations USING (siret)
LEFT JOIN clean_addresses USING (ban_key)
