SELECT DISTINCT run_id, id_persona, topic, sent_at, send_error
FROM send_log AS s
WHERE NOT EXISTS (
    SELECT 1
    FROM zone_messages AS m
    WHERE m.topic = s.topic
        AND msg_key = encode(id_persona::VARCHAR)
        AND msg_time BETWEEN sent_at AND sent_at + INTERVAL 120 SECOND
)
