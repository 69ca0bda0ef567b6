-- The dimension without rows whose key belongs to a pending row.
SELECT * FROM sponsors
WHERE figi_primary_key IS NULL
   OR figi_primary_key NOT IN (
     SELECT figi_primary_key FROM sponsors
     WHERE linkedin_source_name IS NULL AND end_date IS NULL AND figi_primary_key IS NOT NULL)
