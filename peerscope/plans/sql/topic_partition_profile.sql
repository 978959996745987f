SELECT topic, partition_no,
       count(*) AS messages,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS payload_bytes,
       max(broker_ts) AS last_broker_ts,
       last_offset - first_offset + 1 - messages AS missing_offsets
FROM topic_messages
GROUP BY topic, partition_no
