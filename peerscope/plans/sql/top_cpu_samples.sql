SELECT CAST(row_number() OVER (
           ORDER BY cpu_usage DESC, ts DESC NULLS LAST, device_id NULLS LAST, interface NULLS LAST
       ) AS INTEGER) AS place,
       ts, device_id, interface, cpu_usage
FROM device_metrics
WHERE cpu_usage >= 95
QUALIFY place <= 200
