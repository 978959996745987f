SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, router, bgp_neighbors, interfaces) AS INTEGER) AS place,
       router, ts, bgp_neighbors, interfaces
FROM bgp_events
QUALIFY place <= 20
