-- Per UTC day: sponsors observed, sponsors at the 1000-job cap, and their share.
WITH per_key AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, figi_primary_key, MAX(num_jobs) AS max_jobs
  FROM job_counts WHERE figi_primary_key IS NOT NULL GROUP BY 1, 2
)
SELECT day, COUNT(*) AS active_sponsors,
       COUNT(*) FILTER (WHERE max_jobs >= 1000) AS capped_sponsors,
       CAST(COUNT(*) FILTER (WHERE max_jobs >= 1000) AS DOUBLE) / COUNT(*) AS capped_share
FROM per_key GROUP BY day
