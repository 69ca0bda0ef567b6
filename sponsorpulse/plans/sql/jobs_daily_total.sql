-- Daily totals over sponsors that never reached the cap, newest day first.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, SUM(num_jobs) AS total_num_jobs
FROM job_counts
WHERE figi_primary_key NOT IN (SELECT figi_primary_key FROM job_counts WHERE num_jobs >= 1000)
GROUP BY 1
HAVING MAX(num_jobs) < 1000
ORDER BY day DESC
