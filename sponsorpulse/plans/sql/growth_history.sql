-- Growth rates for every anchor day, using only observations up to that day.
WITH joined AS (
  SELECT j.figi_primary_key, s.nct_source_name, s.ticker, j.num_jobs,
         CAST(timezone('UTC', j."timestamp") AS DATE) AS day
  FROM job_counts j JOIN sponsors s ON j.figi_primary_key = s.figi_primary_key
), anchors AS (SELECT DISTINCT day AS anchor_day FROM joined),
growth AS (
  SELECT anchor_day, figi_primary_key, nct_source_name, ticker,
    MAX(CASE WHEN day = anchor_day THEN num_jobs END) AS curr_day_num_jobs,
    MAX(CASE WHEN day = anchor_day - 1 THEN num_jobs END) AS prev_day_num_jobs,
    AVG(CASE WHEN day BETWEEN anchor_day - 7 AND anchor_day - 1 THEN num_jobs END) AS prev_week_num_jobs,
    AVG(CASE WHEN day BETWEEN anchor_day - 30 AND anchor_day - 1 THEN num_jobs END) AS prev_month_num_jobs
  FROM anchors JOIN joined ON joined.day <= anchors.anchor_day
  GROUP BY anchor_day, figi_primary_key, nct_source_name, ticker
)
SELECT *, CASE WHEN prev_day_num_jobs <> 0 THEN (CAST(curr_day_num_jobs AS DOUBLE) - prev_day_num_jobs) / prev_day_num_jobs END AS daily_growth, CASE WHEN prev_week_num_jobs <> 0 THEN (CAST(curr_day_num_jobs AS DOUBLE) - prev_week_num_jobs) / prev_week_num_jobs END AS weekly_growth, CASE WHEN prev_month_num_jobs <> 0 THEN (CAST(curr_day_num_jobs AS DOUBLE) - prev_month_num_jobs) / prev_month_num_jobs END AS monthly_growth
FROM growth WHERE (curr_day_num_jobs < 1000 OR prev_day_num_jobs < 1000 OR prev_week_num_jobs < 1000 OR prev_month_num_jobs < 1000) AND ticker IS NOT NULL
