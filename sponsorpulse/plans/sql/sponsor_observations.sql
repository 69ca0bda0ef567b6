-- Observations paired with every sponsor row of equal key.
SELECT j.figi_primary_key, s.nct_source_name, s.ticker, j.num_jobs, j."timestamp",
       CAST(timezone('UTC', j."timestamp") AS DATE) AS day
FROM job_counts j JOIN sponsors s ON j.figi_primary_key = s.figi_primary_key
