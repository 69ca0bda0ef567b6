-- Next dimension version: untouched rows plus every pending row in its new state.
WITH parsed AS (
  SELECT *, json_type(j) = 'OBJECT' AS is_object, json_type(j, '$.data') AS data_type,
         json_array_length(j, '$.data') AS data_len, len(json_keys(j)) AS n_keys
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM security_responses)
), classified AS (
  SELECT *,
    CASE WHEN is_object AND data_type = 'ARRAY' AND data_len > 0 THEN 'hit'
         WHEN is_object AND ((data_type = 'ARRAY' AND data_len = 0) OR n_keys = 0) THEN 'empty'
         ELSE 'error' END AS status,
    CASE WHEN is_object AND data_type = 'ARRAY' THEN data_len
         WHEN is_object AND n_keys = 0 THEN 0 END AS hit_count
  FROM parsed
), latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY lookup_key, security_type
                                 ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM classified) WHERE rn = 1
), effective AS (
  SELECT lookup_key, security_type, response_id, status,
    CASE WHEN status = 'hit' THEN json_extract_string(j, '$.data[0].figi') END AS figi,
    CASE WHEN status = 'hit' THEN json_extract_string(j, '$.data[0].name') END AS name,
    CASE WHEN status = 'hit' THEN json_extract_string(j, '$.data[0].ticker') END AS ticker,
    CASE WHEN status = 'hit' THEN json_extract_string(j, '$.data[0].exchCode') END AS exch_code,
    CASE WHEN status = 'hit' THEN json_extract_string(j, '$.data[0].compositeFIGI') END AS composite_figi,
    CASE WHEN status = 'hit' THEN json_extract_string(j, '$.data[0].securityType') END AS hit_security_type,
    CASE WHEN status = 'hit' THEN json_extract_string(j, '$.data[0].marketSector') END AS market_sector,
    CASE WHEN status = 'hit' THEN json_extract_string(j, '$.data[0].shareClassFIGI') END AS share_class_figi
  FROM latest
), adr AS (SELECT * FROM effective WHERE security_type = 'ADR'),
cs AS (SELECT * FROM effective WHERE security_type = 'Common Stock'),
k AS (SELECT DISTINCT lookup_key FROM effective),
choice AS (
  SELECT k.lookup_key,
    CASE WHEN adr.status = 'hit' THEN 'matched'
         WHEN adr.status = 'empty' AND cs.status = 'hit' THEN 'matched'
         WHEN adr.status = 'empty' AND cs.status = 'empty' THEN 'unmatched'
         ELSE 'pending' END AS outcome,
    CASE WHEN adr.status = 'hit' THEN 'ADR' WHEN adr.status = 'empty' AND cs.status = 'hit' THEN 'Common Stock' END AS chosen_type,
    CASE WHEN adr.status = 'hit' THEN adr.figi WHEN adr.status = 'empty' AND cs.status = 'hit' THEN cs.figi END AS figi,
    CASE WHEN adr.status = 'hit' THEN adr.name WHEN adr.status = 'empty' AND cs.status = 'hit' THEN cs.name END AS name,
    CASE WHEN adr.status = 'hit' THEN adr.ticker WHEN adr.status = 'empty' AND cs.status = 'hit' THEN cs.ticker END AS ticker,
    CASE WHEN adr.status = 'hit' THEN adr.exch_code WHEN adr.status = 'empty' AND cs.status = 'hit' THEN cs.exch_code END AS exch_code,
    CASE WHEN adr.status = 'hit' THEN adr.composite_figi WHEN adr.status = 'empty' AND cs.status = 'hit' THEN cs.composite_figi END AS composite_figi,
    CASE WHEN adr.status = 'hit' THEN adr.hit_security_type WHEN adr.status = 'empty' AND cs.status = 'hit' THEN cs.hit_security_type END AS hit_security_type,
    CASE WHEN adr.status = 'hit' THEN adr.market_sector WHEN adr.status = 'empty' AND cs.status = 'hit' THEN cs.market_sector END AS market_sector,
    CASE WHEN adr.status = 'hit' THEN adr.share_class_figi WHEN adr.status = 'empty' AND cs.status = 'hit' THEN cs.share_class_figi END AS share_class_figi
  FROM k LEFT JOIN adr USING (lookup_key) LEFT JOIN cs USING (lookup_key)
), pending AS (
  SELECT *, array_to_string(list_slice(regexp_extract_all(replace(replace(nct_source_name, ',', ''), '.', ''), '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+'), 1, 2), ' ') AS lookup_key FROM sponsors WHERE linkedin_source_name IS NULL AND end_date IS NULL
),
pending_keys AS (SELECT DISTINCT figi_primary_key FROM pending WHERE figi_primary_key IS NOT NULL),
rest AS (
  SELECT * FROM sponsors s
  WHERE NOT (linkedin_source_name IS NULL AND end_date IS NULL)
    AND (figi_primary_key IS NULL OR figi_primary_key NOT IN (SELECT figi_primary_key FROM pending_keys))
),
decided AS (SELECT p.*, COALESCE(c.outcome, 'pending') AS outcome, c.figi AS h_figi, c.name AS h_name,
                   c.ticker AS h_ticker, c.exch_code AS h_exch, c.hit_security_type AS h_type,
                   c.market_sector AS h_sector, c.composite_figi AS h_comp, c.share_class_figi AS h_share
            FROM pending p LEFT JOIN choice c USING (lookup_key))
SELECT * FROM rest
UNION ALL
SELECT figi_primary_key,
  CASE WHEN outcome = 'matched' THEN h_figi ELSE figi_id END,
  CASE WHEN outcome = 'matched' THEN h_name ELSE figi_source_name END,
  CASE WHEN outcome = 'matched' THEN h_ticker ELSE ticker END,
  CASE WHEN outcome = 'matched' THEN h_exch ELSE exchange_code END,
  CASE WHEN outcome = 'matched' THEN h_type ELSE security_type END,
  CASE WHEN outcome = 'matched' THEN h_sector ELSE market_sector END,
  CASE WHEN outcome = 'matched' THEN h_comp ELSE figi_composite END,
  CASE WHEN outcome = 'matched' THEN h_share ELSE share_class END,
  start_date,
  CASE WHEN outcome = 'unmatched' THEN start_date ELSE end_date END,
  nct_source_name,
  CASE WHEN outcome <> 'pending' THEN '"' || nct_source_name || '"' ELSE linkedin_source_name END
FROM decided
