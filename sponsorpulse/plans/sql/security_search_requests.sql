-- Two searches per distinct pending lookup key.
SELECT DISTINCT array_to_string(list_slice(regexp_extract_all(replace(replace(nct_source_name, ',', ''), '.', ''), '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+'), 1, 2), ' ') AS query, 'US' AS exch_code, t.security_type
FROM sponsors, (VALUES ('ADR'), ('Common Stock')) AS t(security_type)
WHERE linkedin_source_name IS NULL AND end_date IS NULL
