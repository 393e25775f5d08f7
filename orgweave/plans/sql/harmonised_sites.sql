-- Unique records with their folded street.
SELECT *,
    trim(regexp_replace(strip_accents(lower(concat(addr_type, ' ', addr_street))), '[^\pL\pN]+', ' ', 'g'))
        AS street
FROM unique_records
