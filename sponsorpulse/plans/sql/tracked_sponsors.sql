-- Sponsors whose job counts are collected.
SELECT DISTINCT figi_primary_key, linkedin_source_name FROM sponsors WHERE linkedin_source_name IS NOT NULL
