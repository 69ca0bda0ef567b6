-- Observation keys, NULL as one, without a sponsor row.
SELECT figi_primary_key, COUNT(*) AS num_rows, MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM job_counts j
WHERE NOT EXISTS (SELECT 1 FROM sponsors s WHERE s.figi_primary_key = j.figi_primary_key)
GROUP BY 1
