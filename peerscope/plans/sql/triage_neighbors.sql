WITH polls AS (
    SELECT seq, router, neighbor, ts, upper(trim(state, E' \t\r\n')) AS state
    FROM state_polls
    WHERE ts IS NOT NULL AND neighbor IS NOT NULL AND trim(state, E' \t\r\n') <> ''
), troubled AS (
    SELECT * FROM polls
    QUALIFY row_number() OVER (PARTITION BY router, neighbor ORDER BY ts DESC, seq DESC) = 1 AND state <> 'ESTABLISHED'
), probes AS (
    SELECT * FROM neighbor_probes
    QUALIFY row_number() OVER (PARTITION BY router, neighbor, probe ORDER BY probed_at DESC, probe_id DESC) = 1
)
SELECT router, neighbor, state, ts,
       state IN ('IDLE', 'ACTIVE') AS idle_or_active,
       coalesce(resolves, false) AS resolves,
       rtt_ms,
       rtt_ms IS NOT NULL AS reachable,
       coalesce(admin_status, 'UNKNOWN') AS admin_status
FROM troubled
LEFT JOIN (SELECT router, neighbor, resolves FROM probes WHERE probe = 'dns') USING (router, neighbor)
LEFT JOIN (SELECT router, neighbor, rtt_ms FROM probes WHERE probe = 'ping') USING (router, neighbor)
LEFT JOIN (SELECT router, neighbor, admin_status FROM probes WHERE probe = 'admin') USING (router, neighbor)
