-- Keys stored on more than one row.
WITH versions AS (
  SELECT figi_primary_key, COUNT(*) AS num_versions
  FROM (SELECT DISTINCT * FROM sponsors WHERE figi_primary_key IS NOT NULL) GROUP BY 1
), rows_per_key AS (
  SELECT figi_primary_key, COUNT(*) AS num_rows,
         BOOL_OR(linkedin_source_name IS NULL AND end_date IS NULL) AS has_pending
  FROM sponsors WHERE figi_primary_key IS NOT NULL GROUP BY 1
)
SELECT figi_primary_key, num_rows, num_versions, has_pending
FROM rows_per_key JOIN versions USING (figi_primary_key)
WHERE num_rows >= 2
