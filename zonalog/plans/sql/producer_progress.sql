WITH ids AS (
    SELECT run_id, id, (row_number() OVER (ORDER BY run_id, id) - 1) // 100000000 AS step
    FROM (SELECT run_id, unnest(range(1, total_registros + 1)) AS id FROM producer_runs)
), steps AS (
    SELECT step, run_id, max(id) AS sent_up_to, n, count(*) FILTER ((id - 1) % 5 + 1 = n) AS in_step
    FROM ids, range(1, 6) AS zones(n)
    GROUP BY step, run_id, n
)
SELECT step, run_id, sent_up_to, 'datos-usuarios-zona' || n AS topic, in_step,
    (sum(in_step) OVER (PARTITION BY run_id, n ORDER BY step))::BIGINT AS sent
FROM steps
