WITH polls AS (
    SELECT seq, router, neighbor, ts, upper(trim(state, E' \t\r\n')) AS state
    FROM state_polls
    WHERE ts IS NOT NULL AND neighbor IS NOT NULL AND trim(state, E' \t\r\n') <> ''
), drops AS (
    SELECT * FROM polls
    QUALIFY state <> 'ESTABLISHED' AND lag(state) OVER (PARTITION BY router, neighbor ORDER BY ts, seq) = 'ESTABLISHED'
)
SELECT seq, router, neighbor, drops.ts, state,
       count(cpu_usage) AS samples,
       count(*) FILTER (cpu_usage >= 90) AS hot_samples,
       avg(cpu_usage) AS mean_cpu
FROM drops
LEFT JOIN device_metrics AS metrics
    ON device_id = router AND metrics.ts > drops.ts - INTERVAL 15 MINUTE AND metrics.ts <= drops.ts
GROUP BY seq, router, neighbor, drops.ts, state
