SELECT CAST(row_number() OVER (ORDER BY hot_samples DESC, device_id) AS INTEGER) AS place, device_id, hot_samples
FROM (
    SELECT device_id, count(*) FILTER (cpu_usage >= 90) AS hot_samples
    FROM device_metrics
    WHERE device_id IS NOT NULL
    GROUP BY device_id
)
QUALIFY place <= 20
