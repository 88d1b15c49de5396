-- Running total of each token's word in (line_id, pos) order.
WITH s AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM word_lines),
t AS (SELECT line_id, CAST(i AS INTEGER) AS pos, parts[i] AS word FROM s, range(1, len(parts) + 1) r(i))
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_cnt FROM t
