-- The outcome of each expectation about a known site.
WITH known AS (SELECT * FROM unique_records WHERE siret IN (SELECT siret FROM record_checks)),
filled AS (
    UNPIVOT (SELECT siret AS site, COLUMNS(*)::VARCHAR FROM known)
    ON COLUMNS(* EXCLUDE (site)) INTO NAME field VALUE content
)
SELECT check_id, expected.siret, check_kind,
    CASE
        WHEN check_kind = 'exists' AND known.siret IS NOT NULL THEN 'pass'
        WHEN check_kind = 'absent' AND known.siret IS NULL THEN 'pass'
        WHEN check_kind IN ('not_null', 'equals') AND known.siret IS NULL THEN 'skipped'
        WHEN check_kind = 'not_null' AND content IS NOT NULL THEN 'pass'
        WHEN check_kind = 'equals' AND content = wanted
            AND field NOT IN ('date_publication_jo', 'rna_match_score', 'latitude', 'longitude', 'geo_score')
            THEN 'pass'
        ELSE 'fail'
    END AS outcome
FROM record_checks AS expected
LEFT JOIN known ON known.siret = expected.siret
LEFT JOIN filled ON site = expected.siret AND field = field_name
