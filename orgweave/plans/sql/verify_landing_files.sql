-- The status of every archive that is listed or has landed.
SELECT
    file_name,
    coalesce(listed.registry, landed.registry) AS registry,
    octet_length(payload) AS size_bytes,
    md5(payload) AS md5,
    CASE
        WHEN landed.file_name IS NULL THEN 'missing'
        WHEN listed.file_name IS NULL THEN 'unlisted'
        WHEN size_bytes < min_bytes THEN 'too_small'
        WHEN size_bytes <> announced_bytes THEN 'size_mismatch'
        WHEN recorded_md5 IS NULL THEN 'recorded'
        WHEN md5(payload) <> recorded_md5 THEN 'changed'
        ELSE 'verified'
    END AS status,
    status IN ('recorded', 'verified') AS usable
FROM landing_manifest AS listed FULL JOIN landing_files AS landed USING (file_name)
