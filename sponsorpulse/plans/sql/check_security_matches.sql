WITH names AS (
  SELECT nct_source_name AS name FROM sponsors WHERE nct_source_name IS NOT NULL
  UNION
  SELECT figi_source_name FROM sponsors WHERE figi_source_name IS NOT NULL
), words AS (
  SELECT name, unnest(list_distinct(list_transform(regexp_extract_all(name, '[\p{L}\p{N}]+'), lambda w: lower(w)))) AS word FROM names
), weights AS (
  SELECT word, ln((2 + (SELECT count(*) FROM names)) / (1 + count(*))) AS weight FROM words GROUP BY word
), pairs AS (
  SELECT DISTINCT figi_primary_key, nct_source_name, figi_source_name FROM sponsors
  WHERE end_date IS NULL AND linkedin_source_name IS NOT NULL AND figi_source_name IS NOT NULL
), held AS (
  SELECT p.*, w.word, count(*) AS names
  FROM pairs p JOIN words w ON w.name = p.nct_source_name OR w.name = p.figi_source_name
  GROUP BY ALL
), scored AS (
  SELECT figi_primary_key, nct_source_name, figi_source_name,
    sum(CASE WHEN names = 2 OR nct_source_name = figi_source_name THEN weight ELSE 0 END) / sum(weight) AS similarity
  FROM held JOIN weights USING (word) GROUP BY ALL
)
SELECT p.*, coalesce(similarity, 0) AS similarity FROM pairs p LEFT JOIN scored USING (figi_primary_key, nct_source_name, figi_source_name)
