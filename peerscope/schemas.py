"""Explicit DDL schemas for the input tables. Schema inference is never used."""

# Streaming jobs write one ``batch=...`` directory per micro-batch, which Spark reads as a partition column.
BATCH_COLUMN = "batch"

PATH_ELEMENTS = "ARRAY<STRUCT<name: STRING, key: MAP<STRING, STRING>>>"

TYPED_VALUE = """STRUCT<
    string_val: STRING, int_val: BIGINT, uint_val: DECIMAL(20,0), bool_val: BOOLEAN, bytes_val: BINARY,
    double_val: DOUBLE, decimal_val: STRUCT<digits: BIGINT, precision: INT>, leaflist_val: ARRAY<STRING>,
    json_val: STRING, json_ietf_val: STRING, ascii_val: STRING>"""

TABLE_SCHEMAS = {
    "path_updates": "seq BIGINT, router STRING, ts_ns BIGINT, op STRING, path STRING, val STRING",
    "gnmi_responses": f"""
        seq BIGINT, received_at TIMESTAMP, session_id BIGINT, router STRING, sub_mode STRING, kind STRING,
        ts_ns BIGINT, prefix STRUCT<origin: STRING, target: STRING, elem: {PATH_ELEMENTS}>,
        updates ARRAY<STRUCT<elem: {PATH_ELEMENTS}, val: {TYPED_VALUE}>>,
        deletes ARRAY<STRUCT<elem: {PATH_ELEMENTS}>>, is_atomic BOOLEAN""",
    "topic_messages": """
        seq BIGINT, topic STRING, partition_no INT, msg_offset BIGINT, broker_ts TIMESTAMP,
        msg_key STRING, payload STRING""",
    "bgp_events": "router STRING, ts TIMESTAMP, bgp_neighbors STRING, interfaces STRING",
    "device_metrics": """
        ts TIMESTAMP, device_id STRING, interface STRING, cpu_usage INT, mem_usage INT, packet_loss INT,
        latency_ms DOUBLE, bgp_state STRING""",
    "state_polls": "seq BIGINT, router STRING, ts TIMESTAMP, neighbor STRING, state STRING",
    "neighbor_probes": """
        probe_id BIGINT, router STRING, neighbor STRING, probed_at TIMESTAMP, probe STRING,
        resolves BOOLEAN, rtt_ms DOUBLE, admin_status STRING""",
    "device_files": "file_id BIGINT, saved_at TIMESTAMP, device STRING, kind STRING, content STRING",
    "config_log": """
        seq BIGINT, request_id BIGINT, device STRING, sent_at TIMESTAMP, op STRING, path STRING, val STRING""",
    "flows": "flow_id BIGINT, seen_at TIMESTAMP, src STRING, dst STRING",
    "intents": "policy STRING, guest_network STRING, finance_server STRING",
    "acl_rules": "acl_rule STRING",
    "data_models": """
        node STRING, model STRING, kind STRING, list_keys ARRAY<STRING>, value_type STRING,
        value_range STRUCT<low: BIGINT, high: BIGINT>, length_range STRUCT<low: BIGINT, high: BIGINT>,
        pattern STRING, allowed ARRAY<STRING>, mandatory BOOLEAN, choice STRUCT<name: STRING, branch: STRING>,
        only_when STRUCT<sibling: STRING, text: STRING>""",
}
