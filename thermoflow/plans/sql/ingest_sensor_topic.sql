-- Distinct messages (by partition and offset) whose value parses, as typed readings.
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
d AS (SELECT DISTINCT topic_partition, msg_offset, arrival_ts, f_id, f_ts, f_temp FROM c WHERE reason IS NULL)
SELECT topic_partition, msg_offset, arrival_ts, f_id AS id, CAST(f_ts AS BIGINT) AS ts, CAST(f_temp AS DOUBLE) AS temp
FROM d
