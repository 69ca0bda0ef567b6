-- Observations of sponsors that never reached the cap, NOT IN rules.
SELECT * FROM job_counts WHERE figi_primary_key NOT IN (SELECT figi_primary_key FROM job_counts WHERE num_jobs >= 1000)
