-- Comma-separated fields of each non-null value; trailing empty fields dropped.
WITH s AS (
  SELECT topic_partition, msg_offset,
    CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ','), ',') END AS parts
  FROM sensor_messages WHERE value IS NOT NULL)
SELECT topic_partition, msg_offset, CAST(i AS INTEGER) AS field_no, parts[i] AS field
FROM s, range(1, len(parts) + 1) r(i)
