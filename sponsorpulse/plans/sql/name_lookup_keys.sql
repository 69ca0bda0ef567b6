-- Cleaned two-word search key of each pending sponsor.
SELECT DISTINCT figi_primary_key, nct_source_name, array_to_string(list_slice(regexp_extract_all(replace(replace(nct_source_name, ',', ''), '.', ''), '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+'), 1, 2), ' ') AS lookup_key
FROM sponsors WHERE linkedin_source_name IS NULL AND end_date IS NULL
