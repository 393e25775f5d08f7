-- The first unified row of each siret; nulls sort last.
SELECT * FROM unified_records
QUALIFY row_number() OVER (
    PARTITION BY siret
    ORDER BY rna_match_score DESC, id_rna, latitude, longitude, name, enseigne, siren, status, naf,
        postal_code, addr_num, addr_rep, addr_type, addr_street, city, commune_id, categorie_entreprise,
        etablissementsiege, caractereemployeuretablissement, date_publication_jo, asso_nature
) = 1
