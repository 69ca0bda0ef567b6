WITH trials AS (
  SELECT nct_id, source, brief_title,
    lower(array_to_string(regexp_extract_all(translate(source, ',.', ''), '[^\s\x0B\x1C-\x1F\x{85}\p{Z}]+')[1:2], ' ')) AS firm
  FROM studies
  WHERE phase IN ('Phase 3', 'Phase 2/Phase 3') AND source_class = 'INDUSTRY' AND source <> '[Redacted]' AND brief_title IS NOT NULL
), words AS (
  SELECT DISTINCT nct_id, lower(unnest(regexp_extract_all(brief_title, '[\p{L}\p{N}]+'))) AS word FROM trials
), weights AS (
  SELECT word, ln((2 + (SELECT count(*) FROM trials)) / (1 + count(*))) AS weight FROM words GROUP BY word
), totals AS (
  SELECT nct_id, sum(weight) AS total FROM words JOIN weights USING (word) GROUP BY nct_id
), shared AS (
  SELECT a.nct_id, b.nct_id AS other, sum(weight) AS both_hold
  FROM words a JOIN words b USING (word) JOIN weights USING (word) GROUP BY ALL
), scored AS (
  SELECT s.nct_id, s.other, y.source, round(both_hold / (p.total + q.total - both_hold), 6) AS similarity
  FROM shared s
  JOIN totals p ON p.nct_id = s.nct_id JOIN totals q ON q.nct_id = s.other
  JOIN trials x ON x.nct_id = s.nct_id JOIN trials y ON y.nct_id = s.other
  WHERE x.source <> y.source AND (x.firm <> y.firm OR x.firm = '')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY similarity DESC, other) AS rank FROM scored WHERE similarity > 0
)
SELECT nct_id, rank, other AS competitor_nct_id, source AS competitor_source, similarity FROM ranked WHERE rank <= 5
