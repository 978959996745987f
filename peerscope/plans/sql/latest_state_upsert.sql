WITH polls AS (
    SELECT seq, router, neighbor, ts, upper(trim(state, E' \t\r\n')) AS state
    FROM state_polls
    WHERE ts IS NOT NULL AND neighbor IS NOT NULL AND trim(state, E' \t\r\n') <> ''
)
SELECT router, neighbor, state, ts, seq
FROM polls
QUALIFY row_number() OVER (PARTITION BY router, neighbor ORDER BY ts DESC, seq DESC) = 1
