-- Every site as a nested document.
SELECT
    siret, id_rna AS rna, name, status, asso_nature AS nature, categorie_entreprise, enseigne,
    {
        'number': nullif(addr_num, ''),
        'street': nullif(concat_ws(' ', nullif(addr_type, ''), addr_street), ''),
        'postal_code': postal_code,
        'city': city,
        'is_ban_validated': is_ban_validated,
        'latitude': latitude::DOUBLE,
        'longitude': longitude::DOUBLE
    } AS address
FROM unique_records
