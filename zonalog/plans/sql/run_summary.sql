WITH sends AS (
    SELECT DISTINCT *, send_error IS NULL AND ack_partition IS NOT NULL AND ack_offset IS NOT NULL AS is_acknowledged
    FROM send_log
),
tallies AS (
    SELECT
        run_id,
        count(*) AS sent,
        count(send_error) AS failed,
        count(*) FILTER (is_acknowledged) AS acknowledged,
        max(sent_at) AS last_sent,
        list_sort(
            list(epoch_us(answered_at) - epoch_us(sent_at)) FILTER (is_acknowledged AND answered_at IS NOT NULL)
        ) AS delays
    FROM sends
    GROUP BY run_id
)
SELECT
    run_id,
    demo_id,
    total_registros,
    coalesce(sent, 0) AS sent,
    coalesce(failed, 0) AS failed,
    coalesce(acknowledged, 0) AS acknowledged,
    coalesce(acknowledged, 0) >= total_registros AS is_complete,
    (epoch_us(last_sent) - epoch_us(started_at)) / 1e6 AS elapsed_seconds,
    delays[(len(delays) * 95 + 99) // 100] / 1e6 AS ack_p95_seconds
FROM producer_runs
LEFT JOIN tallies USING (run_id)
