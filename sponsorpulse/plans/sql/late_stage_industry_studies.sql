-- Studies passing the late-stage industry screen as of 2024-12-31.
SELECT nct_id, source, phase, overall_status, source_class, last_update_submitted_date
FROM studies
WHERE phase IN ('Phase 3', 'Phase 2/Phase 3')
  AND overall_status IN ('Active, not recruiting', 'Completed')
  AND source_class = 'INDUSTRY'
  AND last_update_submitted_date >= DATE '2024-12-31' - INTERVAL 3 MONTH
  AND source <> '[Redacted]'
