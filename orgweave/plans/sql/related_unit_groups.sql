-- Legal units connected through shops: one sign at one address.
WITH RECURSIVE members AS (
    SELECT siren AS node,
        CASE WHEN enseigne IS NOT NULL AND addr_num <> '' AND addr_street IS NOT NULL AND postal_code <> '00000'
            THEN [enseigne, ban_key] END AS shared
    FROM clean_establishments
    WHERE siren IS NOT NULL
),
edges AS (SELECT DISTINCT one.node, other.node AS next FROM members AS one JOIN members AS other USING (shared)),
reached (node, root) AS (
    SELECT node, node FROM members
    UNION SELECT next, root FROM reached JOIN edges USING (node) WHERE root < next
),
roots AS (SELECT node, min(root) AS root FROM reached GROUP BY node)
SELECT node AS siren, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size FROM roots
