SELECT 'device_metrics' AS table_name, count(*) AS row_count, min(ts) AS min_ts, max(ts) AS max_ts FROM device_metrics
UNION ALL
SELECT 'bgp_events', count(*), min(ts), max(ts) FROM bgp_events
