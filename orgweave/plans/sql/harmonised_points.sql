-- Address points that have a postal code, with their folded street.
SELECT *, code_postal AS postal_code,
    nullif(trim(regexp_replace(strip_accents(lower(nom_voie)), '[^\pL\pN]+', ' ', 'g')), '') AS street
FROM clean_addresses
WHERE code_postal <> '00000'
