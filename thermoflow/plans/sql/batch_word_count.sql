-- Occurrences per distinct token (split at single spaces, trailing empty tokens dropped).
WITH s AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM word_lines),
t AS (SELECT line_id, CAST(i AS INTEGER) AS pos, parts[i] AS word FROM s, range(1, len(parts) + 1) r(i))
SELECT word, count(*) AS cnt FROM t GROUP BY word
