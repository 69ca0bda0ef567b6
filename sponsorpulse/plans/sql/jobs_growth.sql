-- Current and trailing counts per sponsor relative to the newest joined day.
WITH joined AS (
  SELECT j.figi_primary_key, s.nct_source_name, s.ticker, j.num_jobs,
         CAST(timezone('UTC', j."timestamp") AS DATE) AS day
  FROM job_counts j JOIN sponsors s ON j.figi_primary_key = s.figi_primary_key
), anchor AS (SELECT MAX(day) AS d FROM joined),
growth AS (
  SELECT figi_primary_key, nct_source_name, ticker,
    MAX(CASE WHEN day = d THEN num_jobs END) AS curr_day_num_jobs,
    MAX(CASE WHEN day = d - 1 THEN num_jobs END) AS prev_day_num_jobs,
    AVG(CASE WHEN day BETWEEN d - 7 AND d - 1 THEN num_jobs END) AS prev_week_num_jobs,
    AVG(CASE WHEN day BETWEEN d - 30 AND d - 1 THEN num_jobs END) AS prev_month_num_jobs
  FROM joined, anchor
  GROUP BY figi_primary_key, nct_source_name, ticker
)
SELECT * FROM growth WHERE curr_day_num_jobs < 1000 OR prev_day_num_jobs < 1000 OR prev_week_num_jobs < 1000 OR prev_month_num_jobs < 1000
