WITH RECURSIVE polls AS (
    SELECT seq, router, neighbor, ts, upper(trim(state, E' \t\r\n')) AS state
    FROM state_polls
    WHERE ts IS NOT NULL AND neighbor IS NOT NULL AND trim(state, E' \t\r\n') <> ''
), up AS (
    SELECT router, neighbor FROM polls
    WHERE neighbor <> 'unknown'
    QUALIFY row_number() OVER (PARTITION BY router, neighbor ORDER BY ts DESC, seq DESC) = 1 AND state = 'ESTABLISHED'
), links AS (
    SELECT DISTINCT one.router AS router, other.router AS linked FROM up AS one JOIN up AS other USING (neighbor)
), reachable AS (
    SELECT DISTINCT router, router AS reached FROM state_polls
    UNION
    SELECT reachable.router, linked FROM reachable JOIN links ON links.router = reached
)
SELECT router, min(reached) AS island, count(*) AS island_size FROM reachable GROUP BY router
