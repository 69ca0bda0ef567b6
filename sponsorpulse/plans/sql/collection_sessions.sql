WITH runs AS (
  SELECT timestamp FROM job_counts GROUP BY timestamp HAVING count(DISTINCT figi_primary_key) > 1
), paused AS (
  SELECT timestamp, coalesce(timestamp - lag(timestamp) OVER (ORDER BY timestamp) > INTERVAL 60 MINUTE, true) AS first_run FROM runs
), numbered AS (
  SELECT timestamp, sum(first_run::INT) OVER (ORDER BY timestamp) AS session FROM paused
), sessions AS (
  SELECT session, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS num_runs FROM numbered GROUP BY session
), covered AS (
  SELECT DISTINCT session, figi_primary_key FROM job_counts JOIN numbered USING (timestamp)
  WHERE num_jobs IS NOT NULL AND figi_primary_key IS NOT NULL
), dated AS (
  SELECT *, (SELECT max(published_at) FROM sponsor_versions WHERE published_at <= started_at) AS published_at FROM sessions
)
SELECT started_at, ended_at, num_runs,
  (SELECT count(*) FROM covered c WHERE c.session = d.session) AS covered_sponsors,
  CASE WHEN published_at IS NOT NULL THEN (
    SELECT count(DISTINCT figi_primary_key) FROM sponsor_versions v
    WHERE v.published_at = d.published_at AND linkedin_source_name IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM covered c WHERE c.session = d.session AND c.figi_primary_key = v.figi_primary_key)
  ) END AS missed_sponsors
FROM dated d
