WITH shift AS (
    SELECT to_microseconds(epoch_us(TIMESTAMPTZ '2025-01-10 00:00:00+00') - epoch_us(max(ts))) AS delta
    FROM device_metrics
)
SELECT *, false AS shifted FROM device_metrics
UNION ALL
SELECT * REPLACE (ts + (SELECT delta FROM shift) AS ts), true FROM device_metrics
