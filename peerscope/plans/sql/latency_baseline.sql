SELECT device_id,
       count(*) FILTER (isfinite(latency_ms)) AS samples,
       quantile_cont(latency_ms, 0.95) FILTER (isfinite(latency_ms)) AS p95_lat
FROM device_metrics
WHERE device_id IS NOT NULL
GROUP BY device_id
