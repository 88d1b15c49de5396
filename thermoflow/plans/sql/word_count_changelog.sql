-- Word counts as withdraw/add messages per token.
WITH s AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM word_lines),
t AS (SELECT line_id, CAST(i AS INTEGER) AS pos, parts[i] AS word FROM s, range(1, len(parts) + 1) r(i)),
r AS (SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM t)
SELECT line_id, pos, true AS is_add, word, n AS cnt FROM r
UNION ALL
SELECT line_id, pos, false AS is_add, word, n - 1 AS cnt FROM r WHERE n > 1
