WITH polls AS (
    SELECT seq, router, neighbor, ts, upper(trim(state, E' \t\r\n')) AS state
    FROM state_polls
    WHERE ts IS NOT NULL AND neighbor IS NOT NULL AND trim(state, E' \t\r\n') <> ''
), steps AS (
    SELECT *,
           lag(state) OVER session AS state_before,
           coalesce(epoch_us(lead(ts) OVER session) - epoch_us(ts), 1000000) AS held_us
    FROM polls
    WINDOW session AS (PARTITION BY router, neighbor ORDER BY ts, seq)
)
SELECT router, neighbor,
       count(*) AS polls,
       count(*) FILTER (state <> state_before) AS changes,
       count(*) FILTER (state <> state_before AND state_before = 'ESTABLISHED') AS drops,
       CAST(coalesce(sum(held_us) FILTER (state = 'ESTABLISHED'), 0) AS BIGINT) AS up_us,
       CAST(sum(held_us) AS BIGINT) AS total_us,
       up_us / total_us AS availability
FROM steps
GROUP BY router, neighbor
