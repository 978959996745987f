SELECT partition_no, msg_offset, broker_ts, msg_key, payload
FROM topic_messages
WHERE topic = 'bgp-telemetry' AND partition_no IN (2, 4) AND msg_offset >= 5
ORDER BY msg_offset, partition_no
LIMIT 1000
