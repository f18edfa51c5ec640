WITH slots AS (
    SELECT run_id, 'datos-usuarios-zona' || n AS topic, demo_id FROM producer_runs, range(1, 6) AS zones(n)
)
SELECT run_id, topic, demo_id, count(id_persona) AS sent, count(send_error) AS failed
FROM slots
LEFT JOIN (SELECT DISTINCT * FROM send_log) USING (run_id, topic)
GROUP BY ALL
