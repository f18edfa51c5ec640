WITH candidates AS (
    SELECT
        m.topic, msg_partition, msg_offset,
        list(DISTINCT run_id) FILTER (ack_partition = msg_partition AND ack_offset = msg_offset) AS by_position,
        list(DISTINCT run_id) FILTER (sent_at = msg_time) AS by_time
    FROM zone_messages AS m
    LEFT JOIN send_log AS s ON s.topic = m.topic AND msg_key = encode(id_persona::VARCHAR)
    GROUP BY ALL
), traced AS (
    SELECT
        topic, msg_partition, msg_offset,
        CASE WHEN by_position IS NOT NULL THEN 'position' WHEN by_time IS NOT NULL THEN 'time' ELSE 'none' END AS basis,
        coalesce(len(by_position), len(by_time), 0) AS runs,
        CASE WHEN runs = 1 THEN coalesce(by_position, by_time)[1] END AS run_id
    FROM candidates
)
SELECT traced.*, demo_id AS run_label FROM traced LEFT JOIN producer_runs USING (run_id)
