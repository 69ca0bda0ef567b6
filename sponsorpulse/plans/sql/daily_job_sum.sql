-- Raw daily totals and observation counts.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, SUM(num_jobs) AS total_num_jobs, COUNT(*) AS num_observations
FROM job_counts GROUP BY 1
