-- Largest key issued so far, 0 when there is none.
SELECT COALESCE(MAX(figi_primary_key), 0) AS max_key FROM sponsors
