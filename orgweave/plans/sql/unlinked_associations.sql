-- The rows of associations that no declared siret links to a site.
SELECT * FROM clean_associations ANTI JOIN link_associations USING (id_rna) WHERE id_rna IS NOT NULL
