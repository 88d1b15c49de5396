-- One row per (topic_partition, msg_offset); copies are identical rows.
SELECT DISTINCT msg_id, topic_partition, msg_offset, arrival_ts, value FROM sensor_messages
