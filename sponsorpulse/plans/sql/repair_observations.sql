-- The largest count of each known sponsor and run, ties by phrase.
SELECT * FROM job_counts WHERE figi_primary_key IN (SELECT figi_primary_key FROM sponsors WHERE figi_primary_key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY figi_primary_key, "timestamp" ORDER BY num_jobs DESC NULLS LAST, linkedin_source_name) = 1
