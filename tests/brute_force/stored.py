"""Reference implementations of the queries on the stored snapshot table."""

from collections import Counter

from tests.brute_force.formats import (
    INVALID,
    WHITESPACE,
    STATE_CODES,
    get_by_alias,
    group_by,
    integer,
    items,
    load,
    neighbor_sample,
    string,
)


def _parse_stored_list(list_text):
    """Parse a serialized list and return (parse status, entries)."""
    value, status = load(list_text), None
    if value is INVALID:
        value = load(list_text.replace("'", '"'))
        status = "repaired"
    if isinstance(value, dict):
        return status or "object", [value]
    if isinstance(value, list):
        return status or "array", items(value)
    return "unusable" if list_text.strip(WHITESPACE) else "blank", []


def expected_repair_stored_lists(tables):
    for row in tables["bgp_events"]:
        for column in ("bgp_neighbors", "interfaces"):
            status, entries = _parse_stored_list(row[column])
            yield row["router"], row["ts"], column, status, len(entries)


def expected_stored_neighbor_states(tables):
    for row in tables["bgp_events"]:
        for sample in filter(
            None, map(neighbor_sample, _parse_stored_list(row["bgp_neighbors"])[1])
        ):
            yield row["router"] or "unknown", row["ts"], *sample, STATE_CODES.get(
                sample[1]
            )


def expected_stored_interface_counters(tables):
    for row in tables["bgp_events"]:
        for entry in _parse_stored_list(row["interfaces"])[1]:
            if isinstance(entry, dict):
                name = string(
                    get_by_alias(entry, "name", "interface", "interface_name", "ifname")
                )
                in_packets = integer(
                    get_by_alias(
                        entry, "in_packets", "in-octets", "inOctets", "in", "inPackets"
                    )
                )
                out_packets = integer(
                    get_by_alias(entry, "out_packets", "out-octets", "outOctets", "out")
                )
                yield row["router"] or "unknown", row[
                    "ts"
                ], name or "unknown", in_packets or 0, out_packets or 0


def expected_stored_topology_overview(tables):
    for session, rows in group_by(
        expected_stored_neighbor_states(tables), lambda row: (row[0], row[2])
    ).items():
        latest_row = max(
            rows, key=lambda row: (row[1] is not None, row[1] or 0, row[3])
        )
        yield *session, latest_row[3], latest_row[1]


def expected_mean_packets(tables):
    for interface, rows in group_by(
        expected_stored_interface_counters(tables), lambda row: (row[0], row[2])
    ).items():
        yield *interface, len(rows), sum(row[3] for row in rows) / len(rows)


def expected_list_entities(tables):
    entities = {
        (name, "router", name)
        for name in (row["router"] or "unknown" for row in tables["bgp_events"])
    }
    entities |= {
        (row[0], "neighbor", row[2]) for row in expected_stored_neighbor_states(tables)
    }
    entities |= {
        (row[0], "interface", row[2])
        for row in expected_stored_interface_counters(tables)
    }
    for rows in group_by(sorted(entities), lambda row: row[:2]).values():
        yield from ((*row, row_number) for row_number, row in enumerate(rows, 1))


def expected_router_history(tables):
    counts = Counter(row["router"] for row in tables["bgp_events"] if row["router"])
    router = min(counts, key=lambda name: (-counts[name], name), default=None)
    router_tables = {
        "bgp_events": [
            row
            for row in tables["bgp_events"]
            if row["router"] == router and row["ts"] is not None
        ]
    }
    points = [
        ("neighbor", name, ts, state, None, None)
        for _, ts, name, state, _ in expected_stored_neighbor_states(router_tables)
    ]
    points += [
        ("interface", name, ts, None, *counters)
        for _, ts, name, *counters in expected_stored_interface_counters(router_tables)
    ]
    for entity, rows in group_by(sorted(points), lambda point: point[:2]).items():
        yield from (
            (*entity, row_number, router, *row[2:])
            for row_number, row in enumerate(rows, 1)
        )
