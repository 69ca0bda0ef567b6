-- New pending dimension rows: keys continue from the largest key, in name byte order.
WITH new_names AS (
  SELECT DISTINCT source AS nct_source_name
  FROM studies st
  WHERE phase IN ('Phase 3', 'Phase 2/Phase 3')
  AND overall_status IN ('Active, not recruiting', 'Completed')
  AND source_class = 'INDUSTRY'
  AND last_update_submitted_date >= DATE '2024-12-31' - INTERVAL 3 MONTH
  AND source <> '[Redacted]'
    AND NOT EXISTS (SELECT 1 FROM sponsors sp WHERE sp.nct_source_name = st.source)
), base AS (SELECT COALESCE(MAX(figi_primary_key), 0) AS max_key FROM sponsors)
SELECT CAST(max_key + ROW_NUMBER() OVER (ORDER BY nct_source_name) AS BIGINT) AS figi_primary_key,
       NULL::VARCHAR AS figi_id, NULL::VARCHAR AS figi_source_name, NULL::VARCHAR AS ticker,
       NULL::VARCHAR AS exchange_code, NULL::VARCHAR AS security_type, NULL::VARCHAR AS market_sector,
       NULL::VARCHAR AS figi_composite, NULL::VARCHAR AS share_class,
       DATE '2024-12-31' AS start_date, NULL::DATE AS end_date,
       nct_source_name, NULL::VARCHAR AS linkedin_source_name
FROM new_names, base
