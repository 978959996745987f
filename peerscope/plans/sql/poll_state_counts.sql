WITH used AS (
    SELECT router, ts, upper(word[1]) || lower(word[2:]) AS state
    FROM (SELECT router, ts, trim(state, E' \t\r\n') AS word FROM state_polls)
    WHERE ts IS NOT NULL AND word <> ''
)
SELECT router, ts, state, coalesce(neighbors, 0) AS neighbors
FROM (SELECT DISTINCT router, ts FROM used)
JOIN (SELECT DISTINCT router, state FROM used) USING (router)
LEFT JOIN (SELECT router, ts, state, count(*) AS neighbors FROM used GROUP BY ALL) USING (router, ts, state)
