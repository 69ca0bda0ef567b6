-- Sponsor and run-stamp pairs stored more than once.
SELECT figi_primary_key, "timestamp", COUNT(*) AS num_rows,
       COUNT(DISTINCT num_jobs) + MAX(CASE WHEN num_jobs IS NULL THEN 1 ELSE 0 END) AS num_distinct_counts
FROM job_counts
WHERE figi_primary_key IS NOT NULL
GROUP BY 1, 2
HAVING COUNT(*) >= 2
