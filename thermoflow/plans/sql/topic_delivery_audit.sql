-- Delivery per partition of the topic: offsets, copies, gaps, and values that parse.
WITH f AS (
  SELECT *, split_part(value, ',', 1) AS f_id, split_part(value, ',', 2) AS f_ts,
         regexp_replace(split_part(value, ',', 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f_temp
  FROM sensor_messages),
c AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT regexp_matches(value, '^[^,]*,[^,]*,(?s:.*)[^,]') THEN 'too_few_fields'
         WHEN f_id = '' THEN 'empty_id'
         WHEN NOT regexp_full_match(f_ts, '[+-]?[0-9]+') OR TRY_CAST(f_ts AS BIGINT) IS NULL THEN 'bad_ts'
         WHEN NOT regexp_full_match(f_temp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              OR NOT isfinite(TRY_CAST(f_temp AS DOUBLE)) THEN 'bad_temp'
    END AS reason
  FROM f),
m AS (SELECT topic_partition, msg_offset, count(*) AS n, bool_or(reason IS NULL)::INT AS ok FROM c GROUP BY ALL)
SELECT topic_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS n_messages,
       (sum(n) - count(*))::BIGINT AS n_copies, max(msg_offset) - min(msg_offset) + 1 - count(*) AS n_missing,
       sum(ok)::BIGINT AS n_valid, (count(*) - sum(ok))::BIGINT AS n_invalid
FROM m GROUP BY topic_partition
