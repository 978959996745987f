"""Small edge-case tables covering ties, nulls, extreme numbers and unusual formatting.

All data, including the malformed documents, is synthetic.
"""

import json
import math
import random
from decimal import Decimal

NEW_YEAR_US = 1_735_689_600_000_000
NEW_YEAR_NS = NEW_YEAR_US * 1000
SECOND_US = 1_000_000

ROUTERS = ("hub", "hub", "hub", "Hub", "édge")
STATES = (
    "ESTABLISHED",
    "ESTABLISHED",
    "established",
    " ESTABLISHED\t",
    "IDLE",
    "Active",
    "CONNECT",
    "",
)
BGP_NEIGHBORS_PATH = "network-instances/network-instance[name=default]/protocols/protocol[name=BGP][identifier=BGP]/bgp/neighbors"

# JSON values of every type, several of them in a form that a parser would normalize.
EDGE_CASE_JSON_VALUES = (
    '"r1"',
    '""',
    '"a\\"b\\\\,}\\u00fc\\n"',
    "null",
    "true",
    "false",
    "0",
    "-0",
    "0.0",
    "7",
    "-7",
    "1.50",
    "12.0",
    "1e3",
    "-12.75",
    '"12"',
    '"-3"',
    '"12.5"',
    '" 12"',
    '"12\\n"',
    '"0"',
    "9223372036854775807",
    "9223372036854775808",
    "[]",
    '[ 1, "]" ]',
    "{}",
    '{"b": 1.0, "a": [{"router": "inner"}]}',
)

MALFORMED_PAYLOADS = (
    None,
    "",
    " \t\r\n",
    "\f",
    "text",
    "42",
    "null",
    '"{}"',
    "[{}]",
    '{"router": "r1"',
    '{"router": "r1"} x',
    "{}{}",
    "{}]",
    "{},0]",
    '{},"x":1',
    "{'router': 'r1'}",
    '{"cpu_percent": NaN}',
    '{"cpu_percent": 099}',
    '{"a": 1,}',
    '{"a": "\t"}',
)


def _add_sequence_numbers(rows: list[dict], column: str = "seq") -> list[dict]:
    return [{column: 10 * index - 50, **row} for index, row in enumerate(rows)]


def _random_json_object(draw: random.Random, members: dict[str, str | None]) -> str:
    """Build a JSON object from serialized members, with random order and whitespace. None values are omitted."""
    fields = [(name, value) for name, value in members.items() if value is not None]
    draw.shuffle(fields)
    colon, comma = draw.choice(((":", ","), (": ", ", "), (" :\n", " ,\t")))
    return "{" + comma.join(f'"{name}"{colon}{value}' for name, value in fields) + "}"


def _random_json_value(draw: random.Random, *common_values: str | None) -> str | None:
    return (
        draw.choice(common_values)
        if draw.random() < 0.7
        else draw.choice((None, *EDGE_CASE_JSON_VALUES))
    )


def path_updates() -> list[dict]:
    rng = random.Random(1)
    state_paths = (
        f"{BGP_NEIGHBORS_PATH}/neighbor[neighbor-address=192.0.2.1]/state/session-state",
        f"/oc:{BGP_NEIGHBORS_PATH}/neighbor[neighbor-address=192.0.2.1]/state//session-state/",
        f"{BGP_NEIGHBORS_PATH}/neighbor[neighbor-address=192.0.2.1]",
        "m:neighbor[vrf=a/b][neighbor-address=2001:db8::1]/session-state",
        "neighbor[neighbor-address=]/session-state[k=v]",
        "neighbor[id=1]/neighbor[neighbor-address=x=y]/neighbor[neighbor-address=z]/operational/session-state",
        "a/m:neighbor[neighbor-address=prefixed]/session-state",
        "interfaces/interface[name=Ethernet1]/state/oper-status",
    )
    state_values = (
        *map(json.dumps, STATES),
        '{"m:session-state": "IDLE"}',
        '{"session-state": "", "m:state": {"session-state": "ACTIVE"}}',
        '{"session-state": 6}',
        '{"a:b:session-state": "IDLE"}',
        '"IDLE" x',
        '{"session-sta',
        ' "a,\\"b\\"\\n" ',
        "null",
        None,
    )
    counter_paths = (
        "interfaces/interface[name=Ethernet1]/state/counters/in-octets",
        "oc:/interfaces/interface[name=Ethernet1]/state/in-octets",
        "//interfaces/interface[name=Ethernet1]/state/out-octets",
        "interfaces/interface[name=Ethernet10]/state/out-octets",
        "interfaces[v=1]/interface[name-id=4][name=et-0/1:2]/config/in-octets",
        "interfaces/interface[name=Ethernet1]/neighbor[neighbor-address=192.0.2.1]/in-octets",
        "interfaces/interface[name=in-octets]/state/in-octets-total",
    )
    counter_values = (
        *(str(100 * step) for step in range(12)),
        '"007"',
        "007",
        " 5 ",
        '{"m:in-octets": "8", "out-octets": 9}',
        '{"in-octets": 8.0}',
        '{"in-octets": 0}',
        str(2**64 - 1),
        str(2**64),
        *EDGE_CASE_JSON_VALUES,
        None,
    )
    delete_paths = (
        "interfaces",
        "/interfaces/interface[name=Ethernet1]/",
        "interfaces/interface[name=Ethernet1]/state/counters",
        "interfaces/interface",
        "interfaces/interface[name=Ethernet1]/state/in",
        *state_paths[:4],
    )
    empty_paths = (None, "", "/", "m:", "/m:/")
    offsets = (
        -NEW_YEAR_NS - 1,
        -1,
        0,
        1,
        999,
        *(seconds * 10**9 for seconds in (*range(1, 70, 2), 3600, 43200, 86400)),
    )

    rows = []
    for _ in range(700):
        op, paths, values = rng.choices(
            (
                ("update", state_paths, state_values),
                ("update", counter_paths, counter_values),
                ("delete", delete_paths + empty_paths, (None,)),
                ("update", empty_paths, ("1",)),
                ("sync", (None,), (None,)),
            ),
            weights=(10, 14, 3, 1, 1),
        )[0]
        ts_ns = NEW_YEAR_NS + rng.choice(offsets) if rng.random() < 0.95 else None
        rows.append(
            dict(
                router=rng.choice(ROUTERS),
                ts_ns=ts_ns,
                op=op,
                path=rng.choice(paths),
                val=rng.choice(values),
            )
        )
    return _add_sequence_numbers(rows)


def gnmi_responses() -> list[dict]:
    rng = random.Random(2)

    def make_element(name: str, **keys: str) -> dict:
        return {
            "name": name,
            "key": [(key.replace("_", "-"), value) for key, value in keys.items()]
            or None,
        }

    def make_neighbor_path(address: str, *names: str) -> list[dict]:
        return [
            make_element("bgp", z="1", a_b="2", a="3"),
            make_element("neighbor", neighbor_address=address),
            *map(make_element, names),
        ]

    paths = [
        *(
            make_neighbor_path(address, "state", "session-state")
            for address in ("10.0.0.1", "10.0.0.10", "10.0.0.2", "")
        ),
        make_neighbor_path("10.0.0.1"),
        make_neighbor_path("10.0.0.1", "neighbor", "description"),
        [make_element("neighbor"), make_element("session-state")],
        [],
    ]
    paths += [
        [{"name": "interface", "key": [("name", name)]}, {"name": leaf, "key": []}]
        for name in ("Ethernet1", "et-0/1")
        for leaf in ("in-octets", "out-octets")
    ]
    texts = ('a,"b"\\', " outer ", "line\r\nbreak\n", "機房", "#1", "007")
    values = [
        None,
        {},
        *({"string_val": text} for text in (*STATES, *texts)),
        *({"ascii_val": text} for text in ("idle", "12")),
        *({"int_val": number} for number in (0, -1, 5, 2**63 - 1)),
        *(
            {"uint_val": Decimal(number)}
            for number in (0, 6, 2**63 - 1, 2**63, 2**64 - 1)
        ),
        *({"bool_val": flag} for flag in (True, False)),
        *({"bytes_val": content} for content in (b"", bytes(range(100)))),
        *(
            {"double_val": number}
            for number in (0.0, 0.0000005, -1.2345675, 1e40, math.inf, math.nan)
        ),
        *(
            {"decimal_val": {"digits": digits, "precision": precision}}
            for digits, precision in ((15, 7), (-125, 2), (2**63 - 1, 0))
        ),
        *({"leaflist_val": names} for names in ([], ["a b", 'q"', "ü"])),
        *(
            {"json_val": text}
            for text in (
                '"IDLE"',
                '"41"',
                "",
                "null",
                " null ",
                "{oops",
                "12.0",
                '"a" b',
                "[1, 2]",
            )
        ),
        *(
            {"json_ietf_val": text}
            for text in (
                '{"m:state": {"session-state": "Active"}}',
                '{"m:in-octets": "3"}',
                "44",
            )
        ),
    ]

    rows = []
    for _ in range(260):
        path, session_id = rng.choice(paths), rng.choice((1, 1, 2, 3))
        prefix_len = rng.randrange(len(path) + 1)
        prefix = {
            "origin": rng.choice((None, "oc")),
            "target": "t",
            "elem": path[:prefix_len] or None,
        }
        updates = [
            {"elem": path[prefix_len:] or None, "val": rng.choice(values)}
            for _ in range(rng.randrange(5))
        ]
        rows.append(
            {
                "received_at": NEW_YEAR_US
                + rng.choice((*range(0, 20), 70, 71)) * SECOND_US
                + rng.choice((0, 0, -1, 7)),
                "session_id": session_id,
                "router": rng.choice(ROUTERS),
                "sub_mode": (
                    ("stream", "poll", "once")[session_id - 1]
                    if rng.random() < 0.9
                    else "poll"
                ),
                "kind": rng.choices(("update", "sync", "error"), (10, 2, 1))[0],
                "ts_ns": rng.choice((None, -1, NEW_YEAR_NS + 999_999_999)),
                "prefix": prefix if prefix_len or rng.random() < 0.3 else None,
                "updates": updates or None,
                "deletes": rng.choice(
                    (None, [], [{"elem": path[prefix_len:]}, {"elem": None}])
                ),
                "is_atomic": rng.choice((None, True, False)),
            }
        )
    rows.append(
        {
            "received_at": NEW_YEAR_US,
            "session_id": 9,
            "router": "mute",
            "sub_mode": "stream",
            "kind": "error",
        }
    )
    return _add_sequence_numbers(rows)


def _random_json_array(
    draw: random.Random, members: dict[str, tuple[str | None, ...]]
) -> str:
    def make_entry() -> str:
        fields = {
            name: _random_json_value(draw, *common_values)
            for name, common_values in members.items()
        }
        return (
            _random_json_object(draw, fields)
            if draw.random() < 0.9
            else draw.choice(EDGE_CASE_JSON_VALUES)
        )

    return (
        "["
        + draw.choice((",", " , ")).join(make_entry() for _ in range(draw.randrange(4)))
        + "]"
    )


def _random_neighbors_json(draw: random.Random) -> str:
    states = tuple(map(json.dumps, STATES))
    return _random_json_array(
        draw,
        {
            "neighbor_ip": ('"n1"', '"n2"'),
            "ip": (None, '"n3"'),
            "state": states,
            "session-state": (None, '"IDLE"'),
        },
    )


def _random_interfaces_json(draw: random.Random) -> str:
    counters = {
        "in_packets": ("0", "5", str(2**63 - 1)),
        "in-octets": (None, "9"),
        "out": (None, "3"),
    }
    return _random_json_array(
        draw, {"name": ('"e1"', '"e2"'), "ifname": (None, '"e3"'), **counters}
    )


def topic_messages() -> list[dict]:
    rng = random.Random(3)
    timestamps = (
        '"2025-01-01T00:00:00Z"',
        '"2025-01-01T00:00:05Z"',
        '"2025-01-01 02:00:01.123456789+02:00"',
        '"2025-01-01T00:00:09"',
        '"2025-02-30T00:00:00Z"',
        '"1969-12-31T23:59:59Z"',
        '"9999-12-31T23:59:59-01:00"',
        '"2025-01-01"',
        '"1735689600"',
        "1735689600",
        "1735689600.0",
        "1735689600123",
        str(10**12),
        str(NEW_YEAR_NS + 1999),
        f'"{NEW_YEAR_NS}"',
        str(10**19),
    )

    def make_snapshot_fields() -> dict:
        return {
            "router": _random_json_value(
                rng, '"r1"', '"r1"', '"R1"', '"interface"', '"a.`b`"'
            ),
            "router_name": _random_json_value(rng, None, '"r2"'),
            "ts": _random_json_value(rng, None, None, rng.choice(timestamps)),
            "timestamp": _random_json_value(rng, *timestamps),
            "interfaces": _random_json_value(rng, _random_interfaces_json(rng)),
            "bgp_neighbors": _random_json_value(
                rng,
                *[_random_neighbors_json(rng)] * 9,
                json.dumps(_random_neighbors_json(rng)),
            ),
        }

    def make_status_fields() -> dict:
        state = rng.choice(STATES)
        address = rng.choice(("192.0.2.1",) * 8 + ("::1", "é"))
        lines = (
            *[f"BGP_NEIGHBOR:{address} STATE:{state}"] * 4,
            f"note BGP_NEIGHBOR:{address}\t\nSTATE:{state} more",
            f"BGP_NEIGHBOR: STATE:IDLE BGP_NEIGHBOR:{address} STATE:{state}",
            f"BGP_NEIGHBOR:{address}\fSTATE:{state}",
            f"bgp_neighbor:{address} state:{state}",
        )
        value = json.dumps({"Value": {"StringVal": state}})
        values = (
            *[value] * 12,
            value[:-1],
            value + "x",
            json.dumps({"Value": {"IntVal": 1}}),
        )
        neighbor_element = {"name": "neighbor", "key": {"neighbor-address": address}}
        elements = (
            *[
                [
                    7,
                    {"name": "neighbor", "key": {"neighbor-address": "first"}},
                    neighbor_element,
                ]
            ]
            * 12,
            [neighbor_element, {"name": "neighbor"}],
            [],
        )
        return {
            "timestamp": rng.choice(
                (str(NEW_YEAR_NS + 1999), _random_json_value(rng, f'"{NEW_YEAR_NS}"'))
            ),
            "message": _random_json_value(rng, *map(json.dumps, lines)),
            "value": rng.choice((json.dumps(rng.choice(values)),) * 9 + (value,)),
            "path": json.dumps({"elem": rng.choice(elements)}),
        }

    def make_cpu_fields() -> dict:
        percents = (
            "94.99",
            "95",
            "95.0",
            '"95"',
            "95.000000000000001",
            "96.5",
            '"96.5"',
            "9.6e1",
            '"9.6e1"',
            '"NaN"',
            "1e30",
        )
        return {
            "host": _random_json_value(rng, '"h"', '"h "', '"H"'),
            "timestamp": _random_json_value(rng, "1735689600123", '"1735689600124"'),
            "cpu_percent": _random_json_value(rng, *percents),
            "reason": _random_json_value(rng, None),
        }

    rows = []
    for topic, make_fields, count in (
        ("bgp-telemetry", make_snapshot_fields, 300),
        ("bgp-status", make_status_fields, 500),
        ("telemetry-cpu", make_cpu_fields, 200),
    ):
        payloads = [
            rng.choice(("", "", " \n"))
            + _random_json_object(rng, make_fields())
            + rng.choice(("", "\r\n"))
            for _ in range(count)
        ]
        escaped = [
            payload.replace('"value"', '"v\\u0061lue"').replace("ssage", "\\u0073sage")
            for payload in payloads[:9]
        ]
        for index, payload in enumerate(
            (*payloads, payloads[-1], *escaped, "{}", *MALFORMED_PAYLOADS)
        ):
            metadata = {
                "partition_no": index % 3,
                "msg_offset": index // 3,
                "broker_ts": NEW_YEAR_US + index % 7 * 999_000,
            }
            rows.append(
                {
                    "topic": topic,
                    **metadata,
                    "msg_key": rng.choice((None, "k")),
                    "payload": payload,
                }
            )
    return _add_sequence_numbers(rows)


def bgp_events() -> list[dict]:
    rng = random.Random(4)

    def maybe_corrupt(text: str) -> str:
        variants = (
            text.replace('"', "'"),
            text[1:-1],
            text[1:-1].replace('"', "'"),
            text[:-1],
            f" {text}\n",
            text + "]",
            "",
            " ",
            "7",
        )
        return text if rng.random() < 0.5 else rng.choice(variants)

    rows = [
        {
            "router": rng.choice((*ROUTERS, "", "unknown")),
            "ts": rng.choice((None, NEW_YEAR_US, NEW_YEAR_US + 1)),
            "bgp_neighbors": maybe_corrupt(_random_neighbors_json(rng)),
            "interfaces": maybe_corrupt(_random_interfaces_json(rng)),
        }
        for _ in range(250)
    ]
    return rows + rows[:20]


def device_metrics() -> list[dict]:
    rng = random.Random(5)
    seconds = (-901, -900, -899, 0, 1, 10, 20, 14_400, 14_401, 86_400, 90_000)
    columns = {
        "ts": (None, *(NEW_YEAR_US + second * SECOND_US for second in seconds)),
        "device_id": (None, "", *ROUTERS),
        "interface": (None, "e1", "e2"),
        "cpu_usage": (None, 0, 50, 89, 90, 95, 95, 120),
        "mem_usage": (None, 10, 20, 30),
        "packet_loss": (None, 0, 0, 4),
        "latency_ms": (
            None,
            math.nan,
            math.inf,
            -math.inf,
            0.0,
            1.0,
            1.0,
            2.0,
            *(rng.expovariate(0.1) for _ in range(60)),
        ),
        "bgp_state": (None, "up", "up", "down", "flap", "UP"),
    }
    rows = [
        {name: rng.choice(values) for name, values in columns.items()}
        for _ in range(400)
    ]
    single_sample_rows = [
        {"device_id": "no-latency", "latency_ms": math.nan},
        {"device_id": "one-sample", "latency_ms": 5.0, "cpu_usage": 1},
    ]
    return (
        rows
        + rows[:40]
        + single_sample_rows
        + [
            {"device_id": "flat", "latency_ms": value, "cpu_usage": 5}
            for value in (1.0, 2.0, 10.0)
        ]
    )


def state_polls() -> list[dict]:
    rng = random.Random(6)
    columns = {
        "router": ROUTERS,
        "ts": (
            None,
            NEW_YEAR_US - 1,
            *(
                NEW_YEAR_US + second * SECOND_US
                for second in (*range(0, 60, 5), 86_400)
            ),
        ),
        "neighbor": (
            None,
            "",
            "unknown",
            "192.0.2.1",
            "192.0.2.1",
            "2001:db8::1",
            "x=y",
        ),
        "state": (None, " \n", "open sent", "router", "ünknown", *STATES),
    }
    rows = [
        {name: rng.choice(values) for name, values in columns.items()}
        for _ in range(400)
    ]
    chain_polls = [
        {
            "router": f"chain-{index:02d}",
            "ts": NEW_YEAR_US,
            "neighbor": neighbor,
            "state": "ESTABLISHED",
        }
        for index in range(12)
        for neighbor in (
            f"link-{index}",
            f"link-{index + 1}" if index != 8 else "unknown",
        )
    ]
    busy_router_polls = [
        {"router": "busy", "ts": NEW_YEAR_US + poll, "state": "idle"}
        for poll in range(105)
    ]
    return _add_sequence_numbers(
        [*rows, *chain_polls, *busy_router_polls, {"router": "silent"}]
    )


def neighbor_probes() -> list[dict]:
    rng = random.Random(7)
    columns = {
        "router": ROUTERS,
        "neighbor": ("", "192.0.2.1", "2001:db8::1", "never-polled"),
        "probed_at": (NEW_YEAR_US, NEW_YEAR_US + 1),
        "probe": ("dns", "ping", "admin"),
        "resolves": (None, True, False),
        "rtt_ms": (None, 0.0, 1.5),
        "admin_status": (None, "", "UP"),
    }
    return _add_sequence_numbers(
        [
            {name: rng.choice(values) for name, values in columns.items()}
            for _ in range(70)
        ],
        "probe_id",
    )


def _random_switch_json(draw: random.Random) -> str:
    members = {
        "name": (
            '"Ethernet0/1"',
            '"GigabitEthernet0/24"',
            '"Ethernet0/1\\n"',
            '"Ethernet0/\\u0663"',
            '"Ethernet1/1"',
        ),
        "description": tuple(
            json.dumps("\U0001f600" * length) for length in (3, 4, 50, 51)
        ),
        "speed": ("1000", "-0.5", '"fast"'),
        "mode": ('"access"', '"access"', '"trunk"', '"trunk"', '"Trunk"'),
        "access-vlan": (None, "1", "4094", "4094.9", "4095"),
        "trunked-vlan": (None, "[]", '[1, "4094", 2.50]', "[0]", "[null]", '"1, 2"'),
    }
    return (
        '{"switch": '
        + _random_json_object(
            draw,
            {
                "hostname": _random_json_value(draw, '"sw"'),
                "interface": _random_json_array(draw, members),
            },
        )
        + "}"
    )


def device_files() -> list[dict]:
    rng = random.Random(8)
    header = "timestamp,device_id,interface,cpu_usage,mem_usage,packet_loss,latency_ms,bgp_state"
    records = (
        '2025-01-01 00:00:00, d ,"a,""b""",-1,007,"",1.50,up',
        ",,,,,,,",
        "",
        header,
        "2025-01-01,d,e,1,1,1,1,up",
        ",d,e,2147483648,1,1,1,up",
        ",d,e,1,1.0,1,1,up",
        ",d,e,1,1, 1,1,up",
        ",d,e,1,1,1,1e3,up",
        ",d,e,1,1,1,NaN,up",
        ',d,"open,1,1,1,1,up',
        ',d,"a"b,1,1,1,1,up',
        ",d,e,1,1,1,1",
        ",d,e,1,1,1,1,up,",
        ",d\\,e,1,1,1,1,up",
    )
    state_lines = (
        "timestamp,neighbor-ip,session-state",
        "2025-01-01T00:00:00Z,192.0.2.1,idle",
        "2025-01-01 01:00:00+01:00,192.0.2.1, Active ",
        "2025-01-01T00:00:00.1234567Z, n ,",
        "2025-01-01T00:00:05,,IDLE",
        " 2025-01-01T00:00:10Z\t,x=y,IDLE",
        "",
        "2025-13-01T00:00:00Z,n,IDLE",
        "2025-01-01T24:00:00Z,n,IDLE",
        "2025-01-01T00:00:60Z,n,IDLE",
        "2025-01-01T00:00:00Z,n",
        "2025-01-01T00:00:00Z,n,IDLE,extra",
        "1500-01-01T00:00:00Z,old,IDLE",
    )
    state_path = "/oc:bgp[z=1][a=2]/neighbor[neighbor-address=::1]"
    elements = '[{"name": "neighbor", "key": {"z": "1", "neighbor-address": "::1"}}, {"name": "session-state"}]'
    values = ('"idle"', '{"m:state": {"session-state": "} {"}}', *EDGE_CASE_JSON_VALUES)
    client_updates = ", ".join(
        f'{{"path": "session-state", "val": {value}}}' for value in values
    )
    prefixed_notification = (
        f'{{"prefix": "{state_path}", "update": [{client_updates}]}}'
    )
    cli_updates = ", ".join(
        f'{{"Path": "{state_path}", "values": {{"bgp/neighbor": {value}}}}}'
        for value in values
    )
    stream_updates = [
        f'{{"path": {{"elem": {elements}}},\n "val": {{"Value": {{"AnyVal": {value}}}}}}}'
        for value in values
    ]
    switch_xml = (
        '<data xmlns="urn:x"><s:switch xmlns:s="urn:y"><s:hostname> sw </s:hostname>'
        "<s:interface><s:name>e1</s:name><s:name>second</s:name>"
        "<s:description>a&amp;b<![CDATA[<c>]]>&#252;</s:description><s:speed>4294967296</s:speed>"
        "<s:trunked-vlan>1</s:trunked-vlan><s:mode>access</s:mode><s:trunked-vlan>1</s:trunked-vlan></s:interface>"
        '<!-- spare --><interface id="2"><name>e1</name><speed>004294967295</speed><access-vlan/></interface>'
        "<interface/><interface><name/><speed> 1</speed><mode>trunk</mode><trunked-vlan/></interface>"
        "<interface><name></name><speed/><other><name>nested</name></other></interface></s:switch></data>"
    )
    contents = {
        "metrics_csv": (
            "\r\n".join((header, *records)),
            'extra,"bgp_state",'
            + header.removesuffix(",bgp_state")
            + "\nx,flap,2025-01-01T00:00:00-03:30,d,e,1,2,3,4\n",
            "timestamp,device_id\n2025-01-01T00:00:00Z,d\n",
        ),
        "state_csv": (
            "\n".join(state_lines),
            "\r\n".join(reversed(state_lines)) + "\r\n",
        ),
        "status_log": (
            "\r\n".join(state_lines).replace(",", " | "),
            "\n".join(state_lines).replace(",", "|"),
        ),
        "capture_client": (
            f'{{banner}}\r\n{{"notification": [{{"timestamp": {NEW_YEAR_NS + 1}}}, {prefixed_notification}]}}',
            'banner\n{"notification": [{"timestamp": 5, "prefix": null, "update": [{"path": "m:a/b", "val": 1}]}]}',
            'banner\n{"notification": [{"update": [{"path": "a", "val": 1}]}]} trailing',
            "banner only",
        ),
        "capture_cli": (
            f'[{{"timestamp": {NEW_YEAR_NS + 1}, "updates": [{cli_updates}]}}, {{"updates": []}}]',
            f'[{{"updates": [{cli_updates}]}}',
        ),
        "capture_stream": (
            "\n".join(stream_updates) + "\n",
            "".join(stream_updates[:3]),
            ",".join(stream_updates[:2]),
            "\n".join(stream_updates)[:-1],
        ),
        "switch_json": (
            *(_random_switch_json(rng) for _ in range(120)),
            "{}",
            "[]",
            '{"switch": {"interface": {}}}',
            '{"switch": {',
        ),
        "switch_xml": (
            switch_xml,
            f'<?xml version="1.0" encoding="UTF-8"?>\n<!-- saved -->{switch_xml}\n',
            "<data><switch><interface><name>a\r\nb</name></interface></switch></data>",
            *(
                switch_xml[:-2],
                switch_xml + "text",
                switch_xml + "<more/>",
                switch_xml * 2,
                switch_xml.replace("data", "other"),
                switch_xml + "</file>",
            ),
        ),
    }
    rows = [
        {"saved_at": NEW_YEAR_US, "device": "hub", "kind": kind, "content": content}
        for kind, texts in contents.items()
        for content in (*texts, texts[0], "", None)
    ]
    return _add_sequence_numbers(rows, "file_id")


def config_log() -> list[dict]:
    rng = random.Random(9)
    fragments = (
        (
            "/",
            '{"m:system": {"name": "a", "dns": ["b c", 1.50, null], "none": null, "empty": {}, "list": []}}',
        ),
        ("system", '{"name": "b", "m:name": "later", "names": true}'),
        ("oc:system/m:name", '"c:d"'),
        ("/system/name/", "1e3"),
        (
            "ports",
            '{"m:port": [{"z": 0, "m:a": "x]/y", "config": {"mtu": 1500}}, 7, {"config": {"mtu": 1}}]}',
        ),
        ("ports/port[z=1][m:a=p/q]", '{"config": {"mtu": 9000, "up": false}}'),
        ("ports/port", '[{"a": "p/q", "z": 1, "tags": [[1], []]}]'),
        ("deep", '{"n": ' * 40 + '""' + "}" * 40),
        ("system", "{}"),
        ("system", "null"),
        ("system", None),
        ("system", '{"name": "cut'),
        ("system", '{"name": NaN}'),
    )
    delete_paths = (
        "system/name",
        "system/nam",
        "m:ports/port",
        "ports/port[z=1][a=p/q]/config",
        "ports",
        "/",
    )
    rows = []
    for _ in range(160):
        op = rng.choice(("get", "get", "get", "delete", "replace", "update"))
        path, value = (
            (rng.choice(delete_paths), None)
            if op == "delete"
            else rng.choice(fragments)
        )
        request_id = rng.choice((1, 3, 5)) if op == "get" else rng.randrange(4, 9)
        rows.append(
            {
                "request_id": request_id,
                "device": f"d{rng.randrange(5)}",
                "op": op,
                "path": path,
                "val": value,
            }
        )
    rows += [
        {
            "request_id": 5,
            "device": f"d{device}",
            "op": "get",
            "path": "shared",
            "val": '"norm"' if device else '"other"',
        }
        for device in range(5)
    ]
    rows.append(
        {"request_id": 1, "device": "blank", "op": "get", "path": "/", "val": None}
    )
    rows.append(
        {
            "request_id": 1,
            "device": "uncaptured",
            "op": "update",
            "path": "a",
            "val": "1",
        }
    )
    return _add_sequence_numbers([{**row, "sent_at": NEW_YEAR_US} for row in rows])


def flows() -> list[dict]:
    sources = (
        None,
        "",
        "10.0.0.0",
        "10.0.0.255",
        "10.0.1.0",
        "9.255.255.255",
        "0.0.0.0",
        "255.255.255.255",
        " 10.0.0.1",
        "10.0.0.1\n",
        "10.0.0.01",
        "10.0.0.256",
        "10.0.0",
        "10.0.0.1.1",
        "::1",
        "10.0.0.99999999999999999999",
    )
    pairs = [
        (source, target)
        for source in sources
        for target in ("10.9.0.1", "10.9.0.1", "10.9.0.2", "server", None)
    ]
    rows = [
        {"src": src, "dst": dst, "seen_at": NEW_YEAR_US + index if index % 3 else None}
        for index, (src, dst) in enumerate(pairs)
    ]
    return _add_sequence_numbers(rows, "flow_id") * 2


def intents() -> list[dict]:
    networks = (
        "10.0.0.0/24",
        "10.0.0.77/24",
        "0.0.0.0/0",
        "10.0.1.0/32",
        "10.0.0.0/33",
        "10.0.0.0",
        "10.0.0.0/x",
        "::/0",
        None,
    )
    rows = [
        {"policy": f"p{index % 4}", "guest_network": network, "finance_server": server}
        for index, network in enumerate(networks)
        for server in ("10.9.0.1", "server", "unvisited", None)
    ]
    return rows + rows[:5]


def acl_rules() -> list[dict]:
    rules = (
        "deny ip 10.0.0.0/24 host 10.9.0.1",
        "DENY ip 0.0.0.0/0 host server",
        "deny ip 10.0.0.0/33 host server",
        "",
    )
    return [{"acl_rule": rule} for rule in rules]


def data_models() -> list[dict]:
    def make_node(
        path: str, kind: str = "leaf", value_type: str | None = None, **constraints
    ) -> dict:
        model = "switch" if path.startswith("switch") else "router"
        return {
            "node": path,
            "model": model,
            "kind": kind,
            "list_keys": [],
            "value_type": value_type,
            **constraints,
        }

    return [
        make_node(
            "host",
            "leaf",
            "string",
            pattern="[a-z.]+|x.y",
            length_range={"low": 2, "high": 5},
            mandatory=True,
        ),
        make_node("port", "list", list_keys=["id"]),
        make_node("port/id", "leaf", "integer"),
        make_node("port/up", "leaf", "boolean"),
        make_node("port/mtu", "leaf", "integer", value_range={"low": 68, "high": None}),
        make_node("port/config", "container"),
        make_node(
            "port/config/mode",
            "leaf",
            "string",
            allowed=["access", "trunk"],
            mandatory=True,
        ),
        make_node(
            "port/config/peer",
            "leaf",
            "string",
            pattern="[0-9a-f]+(:[0-9a-f]+)*::[0-9a-f]+",
        ),
        make_node(
            "port/config/vlan",
            choice={"name": "v", "branch": "1"},
            only_when={"sibling": "mode", "text": "access"},
        ),
        make_node(
            "port/config/vlans",
            "leaf-list",
            "integer",
            value_range={"low": 1, "high": 4094},
            choice={"name": "v", "branch": "n"},
        ),
        make_node("switch", "container"),
        make_node("switch/interface", "list", list_keys=["name"]),
        make_node(
            "switch/interface/name", "leaf", "string", pattern=".*Ethernet0/[0-9]+"
        ),
        make_node("switch/interface/speed", "leaf", "integer"),
    ]
