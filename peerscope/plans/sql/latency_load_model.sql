SELECT device_id,
       count(*) AS samples,
       regr_intercept(latency_ms, cpu_usage) AS base_ms,
       regr_slope(latency_ms, cpu_usage) AS ms_per_cpu
FROM device_metrics
WHERE device_id IS NOT NULL AND cpu_usage IS NOT NULL AND isfinite(latency_ms)
GROUP BY device_id
HAVING count(DISTINCT cpu_usage) > 1
