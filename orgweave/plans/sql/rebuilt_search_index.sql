-- The search index, rebuilt in full after the change feed.
-- Reads refresh_unified_records in place of unified_records.
SELECT * FROM search_index
