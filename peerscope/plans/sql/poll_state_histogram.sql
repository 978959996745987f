SELECT router,
       CAST(1 - row_number() OVER (PARTITION BY router ORDER BY ts DESC) AS INTEGER) AS poll_index,
       ts,
       count(*) FILTER (lower(state) = 'established') AS n_established,
       count(*) FILTER (lower(state) = 'active') AS n_active,
       count(*) FILTER (lower(state) = 'connect') AS n_connect,
       count(*) FILTER (lower(state) = 'init') AS n_init,
       count(*) FILTER (lower(state) = 'idle') AS n_idle,
       count(*) FILTER (lower(state) = 'openconfirm') AS n_openconfirm,
       count(*) FILTER (lower(state) = 'opensent') AS n_opensent
FROM state_polls
WHERE ts IS NOT NULL
GROUP BY router, ts
QUALIFY poll_index > -100
