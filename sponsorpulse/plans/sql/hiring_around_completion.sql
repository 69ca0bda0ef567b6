-- Levels of each sponsor in the 26 weeks around a completion, over their mean before it.
WITH events AS (
  SELECT DISTINCT source, primary_completion_date AS completed, figi_primary_key
  FROM studies JOIN sponsors ON nct_source_name = source
  WHERE phase IN ('Phase 3', 'Phase 2/Phase 3') AND source_class = 'INDUSTRY' AND source <> '[Redacted]'
    AND primary_completion_date IS NOT NULL
    AND figi_primary_key NOT IN (SELECT figi_primary_key FROM job_counts WHERE num_jobs >= 1000 AND figi_primary_key IS NOT NULL)
), levels AS (
  SELECT figi_primary_key, CAST("timestamp" AS DATE) AS day, max(num_jobs) AS level FROM job_counts WHERE num_jobs IS NOT NULL GROUP BY ALL
), near AS (
  SELECT e.*, level, CAST(floor((day - completed) / 7.0) AS INT) AS week
  FROM events e JOIN levels USING (figi_primary_key) WHERE day - completed BETWEEN -91 AND 90
), based AS (
  SELECT *, avg(level) FILTER (WHERE week < 0) OVER (PARTITION BY source, completed, figi_primary_key) AS base FROM near
)
SELECT week, count(DISTINCT (source, completed, figi_primary_key)) AS num_events, avg(level / base) AS avg_index
FROM based WHERE base <> 0 GROUP BY week
