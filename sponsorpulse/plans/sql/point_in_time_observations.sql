WITH states AS (
  SELECT figi_primary_key, published_at, nct_source_name, ticker,
    CASE WHEN end_date IS NOT NULL THEN 'unmatched' WHEN linkedin_source_name IS NULL THEN 'pending' ELSE 'matched' END AS state
  FROM sponsor_versions
), best AS (
  SELECT * FROM states
  QUALIFY row_number() OVER (PARTITION BY figi_primary_key, published_at ORDER BY array_position(['matched', 'unmatched', 'pending'], state), nct_source_name, ticker NULLS LAST) = 1
), numbered AS (
  SELECT row_number() OVER () AS id, * FROM job_counts
)
SELECT o.figi_primary_key, o.linkedin_source_name, o.num_jobs, o.timestamp, v.published_at, v.nct_source_name, v.ticker, v.state
FROM numbered o LEFT JOIN best v ON v.figi_primary_key = o.figi_primary_key AND v.published_at <= o.timestamp
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY v.published_at DESC NULLS LAST) = 1
