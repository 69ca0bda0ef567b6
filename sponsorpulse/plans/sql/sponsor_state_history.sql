-- A period starts where the version before held another state of the key, or none.
WITH stamps AS (
  SELECT published_at, row_number() OVER (ORDER BY published_at) AS n, lead(published_at) OVER (ORDER BY published_at) AS next_at
  FROM (SELECT DISTINCT published_at FROM sponsor_versions)
), states AS (
  SELECT figi_primary_key, n, published_at, next_at,
    CASE WHEN bool_or(end_date IS NULL AND linkedin_source_name IS NOT NULL) THEN 'matched'
         WHEN bool_or(end_date IS NOT NULL) THEN 'unmatched' ELSE 'pending' END AS state
  FROM sponsor_versions JOIN stamps USING (published_at) GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN lag(n) OVER w = n - 1 AND lag(state) OVER w = state THEN 0 ELSE 1 END AS starts
  FROM states WINDOW w AS (PARTITION BY figi_primary_key ORDER BY n)
), periods AS (
  SELECT *, sum(starts) OVER (PARTITION BY figi_primary_key ORDER BY n) AS period FROM marked
)
SELECT figi_primary_key, min(published_at) AS valid_from, nullif(max(next_at), TIMESTAMPTZ 'infinity') AS valid_to, state, count(*) AS num_versions
FROM (SELECT * REPLACE (coalesce(next_at, TIMESTAMPTZ 'infinity') AS next_at) FROM periods) GROUP BY figi_primary_key, period, state
