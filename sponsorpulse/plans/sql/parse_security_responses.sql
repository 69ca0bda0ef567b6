-- The latest response per lookup key and type, with its first hit.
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
)
SELECT * FROM effective
