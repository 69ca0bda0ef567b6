-- Every response classified as hit, empty or error.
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
)
SELECT response_id, lookup_key, security_type, status, CAST(hit_count AS INTEGER) AS hit_count FROM classified
