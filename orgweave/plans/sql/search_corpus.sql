-- One document per named site that has a postal code.
WITH firsts AS (
    SELECT * FROM unified_records
    WHERE name IS NOT NULL AND postal_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY siret
        ORDER BY rna_match_score DESC, id_rna, latitude, longitude, name, enseigne, siren, status, naf,
            postal_code, addr_num, addr_rep, addr_type, addr_street, city, commune_id, categorie_entreprise,
            etablissementsiege, caractereemployeuretablissement, date_publication_jo, asso_nature
    ) = 1
)
SELECT siret, name, coalesce(enseigne, '') AS enseigne, coalesce(city, '') AS city, postal_code,
    postal_code[:2] AS dept, is_association, status
FROM firsts
