WITH addresses AS (
    SELECT address, array_to_string([lpad(bin(TRY_CAST(octet AS UTINYINT)), 8, '0') FOR octet IN string_split(address, '.')], '') AS bits
    FROM (SELECT src AS address FROM flows UNION SELECT split_part(guest_network, '/', 1) FROM intents)
    WHERE regexp_full_match(address, '(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*)){3}') AND length(bits) = 32
), networks AS (
    SELECT DISTINCT policy, guest_network, finance_server,
           left(bits, TRY_CAST(split_part(guest_network, '/', 2) AS INTEGER)) AS network_bits
    FROM intents JOIN addresses ON address = split_part(guest_network, '/', 1)
    WHERE regexp_full_match(guest_network, '[^/]*/([12]?[0-9]|3[0-2])')
), violating AS (
    SELECT DISTINCT flow_id, seen_at, src, policy, guest_network, finance_server
    FROM flows
    JOIN addresses ON address = src
    JOIN networks ON dst = finance_server AND starts_with(bits, network_bits)
)
SELECT flow_id, seen.src, dst, policy IS NOT NULL AS violation, policy, guest_network
FROM (SELECT DISTINCT flow_id, src, dst FROM flows) AS seen
LEFT JOIN violating USING (flow_id)
