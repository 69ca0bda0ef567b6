-- Every day of every sponsor, joined to the last count on or before it.
WITH own AS (
  SELECT figi_primary_key, CAST("timestamp" AS DATE) AS day, arg_max(num_jobs, ("timestamp", num_jobs)) AS num_jobs
  FROM job_counts WHERE figi_primary_key IS NOT NULL AND num_jobs IS NOT NULL GROUP BY ALL
), spans AS (
  SELECT figi_primary_key, unnest(generate_series(min(day), (SELECT max(day) FROM own), INTERVAL 1 DAY))::DATE AS day
  FROM own GROUP BY figi_primary_key
)
SELECT s.figi_primary_key, s.day, o.num_jobs, o.day AS observed_day
FROM spans s ASOF JOIN own o ON s.figi_primary_key = o.figi_primary_key AND s.day >= o.day
