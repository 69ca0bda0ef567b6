-- The furthest enriched row of each key and name, ties by all columns in order.
SELECT * FROM sponsors
QUALIFY row_number() OVER (
  PARTITION BY figi_primary_key, nct_source_name
  ORDER BY CASE WHEN end_date IS NOT NULL THEN 1 WHEN linkedin_source_name IS NULL THEN 2 ELSE 0 END,
    figi_id NULLS LAST, figi_source_name NULLS LAST, ticker NULLS LAST, exchange_code NULLS LAST, security_type NULLS LAST,
    market_sector NULLS LAST, figi_composite NULLS LAST, share_class NULLS LAST, start_date NULLS LAST, end_date NULLS LAST,
    linkedin_source_name NULLS LAST
) = 1
