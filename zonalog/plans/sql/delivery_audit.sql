SELECT
    run_id,
    CASE
        WHEN send_error IS NOT NULL THEN 'failed'
        WHEN ack_partition IS NULL OR ack_offset IS NULL THEN 'unanswered'
        WHEN msg_offset IS NULL THEN 'lost'
        WHEN msg_key = encode(id_persona::VARCHAR) THEN 'delivered'
        ELSE 'mismatched'
    END AS outcome,
    count(*) AS sends,
    min(id_persona) AS lowest_id,
    max(id_persona) AS highest_id
FROM (SELECT DISTINCT * FROM send_log) AS s
LEFT JOIN zone_messages AS m ON m.topic = s.topic AND msg_partition = ack_partition AND msg_offset = ack_offset
GROUP BY ALL
