-- Keys, NULL included, that reached the 1000-job cap on any day.
SELECT DISTINCT figi_primary_key FROM job_counts WHERE num_jobs >= 1000
