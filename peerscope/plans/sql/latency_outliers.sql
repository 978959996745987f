WITH measured AS (
    SELECT ts, device_id, interface, latency_ms
    FROM device_metrics
    WHERE device_id IS NOT NULL AND isfinite(latency_ms)
), baseline AS (
    SELECT device_id, round(quantile_cont(latency_ms, 0.95), 6) AS p95_lat FROM measured GROUP BY device_id
)
SELECT CAST(row_number() OVER (
           ORDER BY round(latency_ms - p95_lat, 6) DESC, device_id, ts NULLS LAST, interface NULLS LAST, latency_ms
       ) AS INTEGER) AS place,
       ts, device_id, interface, latency_ms, p95_lat
FROM measured JOIN baseline USING (device_id)
WHERE latency_ms > p95_lat
QUALIFY place <= 200
