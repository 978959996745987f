SELECT CAST(row_number() OVER (
           ORDER BY ts DESC, device_id NULLS LAST, interface NULLS LAST, cpu_usage, mem_usage NULLS LAST,
                    packet_loss NULLS LAST, latency_ms NULLS LAST, bgp_state NULLS LAST
       ) AS INTEGER) AS place,
       ts, device_id, interface, cpu_usage, mem_usage, packet_loss, latency_ms, bgp_state
FROM device_metrics
WHERE cpu_usage >= 90 AND ts BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-01-01 04:00:00+00'
QUALIFY place <= 200
