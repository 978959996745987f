SELECT count(*) AS row_count FROM bgp_events
