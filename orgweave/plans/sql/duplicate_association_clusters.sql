-- Association ids connected through shared sirets, former ids or titles within a postal code.
WITH RECURSIVE members AS (
    SELECT id_rna AS node, unnest([
        'siret:' || nullif(siret, '00000000000000'),
        'former:' || nullif(id_ex, ''),
        nullif(adrs_codepostal, '00000') || ':'
            || nullif(trim(regexp_replace(strip_accents(lower(titre_clean)), '[^\pL\pN]+', ' ', 'g')), '')
    ]) AS shared
    FROM clean_association_rows
    WHERE id_rna IS NOT NULL
),
edges AS (SELECT DISTINCT one.node, other.node AS next FROM members AS one JOIN members AS other USING (shared)),
reached (node, root) AS (
    SELECT node, node FROM members
    UNION SELECT next, root FROM reached JOIN edges USING (node) WHERE root < next
),
roots AS (SELECT node, min(root) AS root FROM reached GROUP BY node)
SELECT node AS id_rna, root AS cluster_id, count(*) OVER (PARTITION BY root) AS cluster_size FROM roots
