-- Messages whose value starts with 'sensor_1', case-sensitive, untrimmed.
SELECT msg_id, topic_partition, msg_offset, arrival_ts, value FROM sensor_messages
WHERE value IS NOT NULL AND starts_with(value, 'sensor_1')
