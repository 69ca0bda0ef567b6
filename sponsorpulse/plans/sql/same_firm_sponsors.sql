WITH RECURSIVE marks AS (
  SELECT DISTINCT figi_primary_key AS k, 's' || share_class AS mark FROM sponsors WHERE share_class <> ''
  UNION
  SELECT DISTINCT figi_primary_key, 'n' || words FROM (
    SELECT figi_primary_key,
      lower(array_to_string(regexp_extract_all(translate(nct_source_name, ',.', ''), '[^\s\x0B\x1C-\x1F\x{85}\p{Z}]+')[1:2], ' ')) AS words
    FROM sponsors
  ) WHERE words <> ''
), linked AS (
  SELECT DISTINCT a.k, b.k AS other FROM marks a JOIN marks b USING (mark)
), reached AS (
  SELECT DISTINCT figi_primary_key AS k, figi_primary_key AS other FROM sponsors
  UNION
  SELECT r.k, l.other FROM reached r JOIN linked l ON r.other = l.k
)
SELECT k AS figi_primary_key, min(other) AS firm_key, count(*) AS num_sponsors FROM reached GROUP BY k
