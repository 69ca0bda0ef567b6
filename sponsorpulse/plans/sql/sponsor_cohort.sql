-- Distinct raw sponsor names with a screened study.
SELECT DISTINCT source AS nct_source_name
FROM studies
WHERE phase IN ('Phase 3', 'Phase 2/Phase 3')
  AND overall_status IN ('Active, not recruiting', 'Completed')
  AND source_class = 'INDUSTRY'
  AND last_update_submitted_date >= DATE '2024-12-31' - INTERVAL 3 MONTH
  AND source <> '[Redacted]'
