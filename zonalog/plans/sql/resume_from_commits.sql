WITH current_commits AS (
    SELECT group_id, topic, msg_partition, next_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, msg_partition ORDER BY committed_at DESC, next_offset DESC
    ) = 1
)
SELECT group_id, topic, msg_partition, msg_offset, msg_time, octet_length(msg_value)::INT AS value_bytes
FROM current_commits
JOIN zone_messages USING (topic, msg_partition)
WHERE regexp_full_match(topic, 'datos-usuarios-zona[1-5]') AND msg_offset >= next_offset
