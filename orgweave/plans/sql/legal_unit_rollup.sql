-- Each organisation over its sites.
SELECT
    siren,
    count(*) AS sites,
    count(*) FILTER (status = 'open') AS open_sites,
    count(DISTINCT postal_code[:2]) FILTER (postal_code <> '00000') AS dept_count,
    min(siret) FILTER (etablissementsiege) AS head_siret,
    first(name ORDER BY siret) FILTER (etablissementsiege) AS head_name,
    first(naf ORDER BY naf_sites DESC, naf) FILTER (naf IS NOT NULL) AS top_naf,
    bool_or(is_association) AS is_association
FROM (SELECT *, count(*) OVER (PARTITION BY siren, naf) AS naf_sites FROM unique_records)
WHERE siren IS NOT NULL
GROUP BY siren
