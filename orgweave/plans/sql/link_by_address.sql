-- Unlinked non-profit sites and associations that are alone at one address.
WITH sites AS (
    SELECT ban_key, min(siret) AS siret
    FROM unique_records
    WHERE id_rna IS NULL AND addr_num <> '' AND addr_street IS NOT NULL AND postal_code <> '00000'
        AND siren IN (SELECT siren FROM legal_units WHERE categoriejuridiqueunitelegale LIKE '92%')
    GROUP BY ban_key
    HAVING count(*) = 1
),
bodies AS (
    SELECT ban_key, min(id_rna) AS id_rna
    FROM unlinked_associations
    GROUP BY ban_key
    HAVING count(DISTINCT id_rna) = 1
)
SELECT siret, id_rna, ban_key, 'ADDRESS_EXACT' AS match_method FROM sites JOIN bodies USING (ban_key)
