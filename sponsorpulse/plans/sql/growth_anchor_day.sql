-- Newest UTC day among observations that join a sponsor, with its look-back bounds.
WITH d AS (
  SELECT MAX(CAST(timezone('UTC', j."timestamp") AS DATE)) AS a
  FROM job_counts j JOIN sponsors s ON j.figi_primary_key = s.figi_primary_key
)
SELECT a AS anchor_day, a - 1 AS prev_day, a - 7 AS week_start, a - 30 AS month_start FROM d
