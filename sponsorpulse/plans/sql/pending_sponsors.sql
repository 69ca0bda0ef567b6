-- Rows waiting for a security search.
SELECT * FROM sponsors WHERE linkedin_source_name IS NULL AND end_date IS NULL
