-- The unified table, rebuilt in full after the change feed.
-- Reads merge_establishment_updates in place of clean_establishments.
SELECT * FROM unified_records
