SELECT router, session_id,
       count(*) AS responses,
       count(*) FILTER (kind = 'error') AS errors,
       min(received_at) AS first_ts,
       max(received_at) AS last_ts,
       epoch_us(min(received_at) FILTER (kind = 'sync')) - epoch_us(min(received_at)) AS sync_wait_us,
       max(epoch_us(received_at) - epoch_us(received_before)) AS longest_silence_us
FROM (
    SELECT *, lag(received_at) OVER (PARTITION BY router, session_id ORDER BY received_at) AS received_before
    FROM gnmi_responses
)
GROUP BY router, session_id
