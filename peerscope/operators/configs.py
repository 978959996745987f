"""Diffs, change previews and drift detection for flattened device configurations.

A *capture* is a full configuration snapshot, stored as fragments: a device's ``get`` rows with one request id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_prepend,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    equal_null,
    explode,
    expr,
    ifnull,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from peerscope.functions import paths
from peerscope.functions.states import ESTABLISHED
from peerscope.functions.text import UNKNOWN, fill_null
from peerscope.operators import ordered
from peerscope.operators.config_trees import flatten
from peerscope.operators.polls import latest_states
from peerscope.operators.ranking import newest
from peerscope.operators.staging import reshuffle_for_skew_join, spread, stage
from peerscope.operators.subtrees import DELETE, UPDATE, surviving, with_next_delete

GET, REPLACE = "get", "replace"
CAPTURE_KEYS = ("device", "request_id")

EDIT_SCHEMA = """
    device STRING, path STRING, op STRING, value STRING, ends ARRAY<INT>,
    request_id BIGINT, phase INT, seq BIGINT, leaf_no INT"""

# Operation order within one request id. A capture comes last, since it already reflects that request's changes.
_PHASES = (DELETE, REPLACE, UPDATE, GET)
_EDIT_ORDER = ("request_id", "phase", "seq", "leaf_no")

_MEGABYTES_PER_CORE = 32
_DEVICES_PER_BLOCK = 1000


def _filter_captures(log: DataFrame) -> DataFrame:
    return log.filter(col("op") == GET)


def _flatten_fragments(fragments: DataFrame, *passthrough_cols: str) -> DataFrame:
    return flatten(
        spread(
            fragments.select(*CAPTURE_KEYS, *passthrough_cols, "seq", "path", "val"),
            _MEGABYTES_PER_CORE,
        )
    )


def filter_since_latest_capture(log: DataFrame) -> DataFrame:
    """Keep each device's latest capture and subsequent requests, or all its requests if it has no capture."""
    captures = reshuffle_for_skew_join(
        _filter_captures(log)
        .groupBy("device")
        .agg(F.max("request_id").alias("captured"))
    )
    request_id = col("request_id")
    latest_capture_id = col("captured")
    is_current = when(col("op") == GET, request_id == latest_capture_id).otherwise(
        fill_null(request_id > latest_capture_id, True)
    )
    return log.join(captures, "device", "left").filter(is_current).drop("captured")


def get_latest_captures(log: DataFrame) -> DataFrame:
    """Return the fragments of each device's latest capture."""
    return filter_since_latest_capture(_filter_captures(log))


def leaves(log: DataFrame) -> DataFrame:
    """Flatten each capture and deduplicate by path, keeping the last value by fragment, then document order."""
    leaf_rows = (
        _flatten_fragments(_filter_captures(log))
        .filter(isnotnull("value"))
        .drop("ends")
    )
    return newest(leaf_rows, [*CAPTURE_KEYS, "path"], ["seq", "leaf_no"]).select(
        *CAPTURE_KEYS, "path", "value"
    )


def _to_diff_rows(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each row whose ``before`` and ``after`` differ into a '-' row, a '+' row or both."""
    signs = {"before": "-", "after": "+"}
    sides = (
        struct(lit(sign).alias("sign"), col(side).alias("value"))
        for side, sign in signs.items()
    )
    changed = pairs.filter(~equal_null("before", "after"))
    return changed.select(*keys, inline(array(*sides))).filter(isnotnull("value"))


def _last_value(condition: Column) -> Column:
    return F.max(when(condition, struct("seq", "leaf_no", "value")))["value"]


def diff_captures(log: DataFrame) -> DataFrame:
    """Diff each capture against the device's previous capture. ``request_id`` identifies the newer one.

    Each leaf is flattened once and replicated for the comparisons with the previous and next captures.
    """
    captures = ordered.scan(
        _filter_captures(log).select(*CAPTURE_KEYS).distinct(),
        ["device"],
        ["request_id"],
        ordered.detect_hot_keys(_filter_captures(log), ["device"]),
        earlier=ordered.lag("request_id"),
        later=ordered.lead("request_id"),
    )
    fragments = _filter_captures(log).join(captures, list(CAPTURE_KEYS))
    comparable_fragments = fragments.filter(isnotnull("earlier") | isnotnull("later"))
    comparison_ids = array_compact(
        array(when(isnotnull("earlier"), col("request_id")), "later")
    )
    is_newer = col("comparison") == col("request_id")
    pairs = (
        _flatten_fragments(comparable_fragments, "earlier", "later")
        .filter(isnotnull("value"))
        .withColumn("comparison", explode(comparison_ids))
        .groupBy(*ordered.sort_keys(["device", "comparison", "path"]))
        .agg(
            _last_value(~is_newer).alias("before"), _last_value(is_newer).alias("after")
        )
    )
    return _to_diff_rows(
        pairs.withColumnRenamed("comparison", "request_id"), [*CAPTURE_KEYS, "path"]
    )


def build_leaf_edits(log: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Normalize captures and change requests into ordered leaf updates and subtree deletes.

    A replace deletes its path before writing, and a capture first deletes the device's entire configuration.
    A replace or update with a null or invalid value produces no edits. ``passthrough_cols`` are copied
    from the log, and are null in a capture's delete.
    """
    op = col("op")
    phase = (array_position(lit(list(_PHASES)), op)).cast("int").alias("phase")
    requests = log.filter(op.isin(*_PHASES)).withColumn(
        "val", when(op == DELETE, "null").otherwise(col("val"))
    )
    is_leaf = isnotnull("value")
    edits = _flatten_fragments(requests, "op", *passthrough_cols).filter(
        is_leaf | op.isin(DELETE, REPLACE)
    )
    edits = edits.withColumns(
        {"phase": phase, "op": when(is_leaf, UPDATE).otherwise(DELETE)}
    )
    root_deletes = (
        _filter_captures(log)
        .select(*CAPTURE_KEYS, phase)
        .distinct()
        .withColumns({"path": lit(""), "op": lit(DELETE)})
    )
    return edits.unionByName(root_deletes, allowMissingColumns=True)


def _ancestor_paths() -> Column:
    return transform(array_prepend("ends", 0), lambda end: left("path", end))


def resolve_edits(edits: DataFrame) -> DataFrame:
    """Compact ``build_leaf_edits`` output to live leaves, plus deletes kept as tombstones against older edits."""
    return surviving(edits, ["device"], _EDIT_ORDER, _ancestor_paths())


def get_effective_config(resolved_edits: DataFrame) -> DataFrame:
    """Return the effective configuration from resolved edits."""
    return resolved_edits.filter(col("op") == UPDATE).select("device", "path", "value")


def preview_changes(log: DataFrame) -> DataFrame:
    """Return the net diff that pending requests would apply to each device."""
    current_log = filter_since_latest_capture(log)
    affected_devices = reshuffle_for_skew_join(
        current_log.filter(col("op") != GET).select("device").distinct()
    )
    edits = stage(
        build_leaf_edits(current_log.join(affected_devices, "device", "left_semi"))
    )
    before = edits.filter(col("phase") == len(_PHASES)).withColumn(
        "is_after", lit(False)
    )
    after = resolve_edits(edits).withColumn("is_after", lit(True))
    pairs = (
        before.unionByName(after)
        .filter(col("op") == UPDATE)
        .groupBy(*ordered.sort_keys(["device", "path"]))
        .agg(
            _last_value(~col("is_after")).alias("before"),
            _last_value(col("is_after")).alias("after"),
        )
    )
    return _to_diff_rows(pairs, ["device", "path"])


def _get_requests_with_base_captures(log: DataFrame) -> DataFrame:
    """Return all change requests, and each capture followed by a change before the device's next capture.

    A capture and the requests based on it share a ``capture_no``.
    """
    known_ops = log.filter(col("op").isin(*_PHASES))
    is_change = col("op") != GET
    flag_aggs = bool_or(is_change).alias("has_change"), bool_or(~is_change).alias(
        "has_capture"
    )
    capture_flag = col("has_capture").cast("int")
    requests = ordered.scan(
        known_ops.groupBy(*CAPTURE_KEYS).agg(*flag_aggs),
        ["device"],
        ["request_id"],
        ordered.detect_hot_keys(known_ops, ["device"]),
        change_follows=ordered.lead("has_change"),
        captures=ordered.running_sum(capture_flag),
    )
    relevant_requests = requests.filter("has_change OR change_follows")
    relevant_requests = reshuffle_for_skew_join(
        relevant_requests.withColumnsRenamed(
            {"device": "of_device", "request_id": "of_request"}
        )
    )
    joined = known_ops.join(
        relevant_requests, expr("device = of_device AND request_id <=> of_request")
    )
    # A change request precedes the capture with the same id.
    capture_no = col("captures") - when(is_change, capture_flag).otherwise(0)
    return joined.filter(is_change | col("change_follows")).select(
        *log.columns, capture_no.alias("capture_no")
    )


def diff_requests(log: DataFrame) -> DataFrame:
    """Return each change request's net diff against the state left by the preceding capture and requests.

    Configurations are not replayed. Each value is valid until its path is overwritten or deleted, or its device
    is next captured. It is the ``after`` of the request that wrote it and the ``before`` of the one that superseded it.
    """
    # capture_no already marks where a capture supersedes a value, so drop its root delete (null capture_no).
    edits = stage(
        build_leaf_edits(_get_requests_with_base_captures(log), "capture_no").filter(
            isnotnull("capture_no")
        )
    )
    order_cols = ["capture_no", *_EDIT_ORDER]
    updates = edits.filter(col("op") == UPDATE)
    deletes = edits.filter(col("op") == DELETE).select("device", "path", *order_cols)
    values = with_next_delete(
        updates,
        deletes,
        ["device"],
        order_cols,
        ordered.detect_hot_keys(edits, ["device"]),
        _ancestor_paths(),
    )
    partition_cols = ["device", "path"]
    next_update = ordered.lead(struct(*order_cols))
    versions = ordered.scan(
        values,
        partition_cols,
        order_cols,
        ordered.detect_hot_keys(updates, partition_cols),
        replaced=next_update,
    )

    def get_change_request_id(edit: Column) -> Column:
        return when(edit["phase"] < len(_PHASES), edit["request_id"])

    def build_diff_side(request_id: Column, is_after: bool) -> Column:
        return struct(request_id.alias("request_id"), lit(is_after).alias("is_after"))

    start_request_id = get_change_request_id(struct(*_EDIT_ORDER))
    end_edit = least("deleted", "replaced")
    end_request_id = when(
        end_edit["capture_no"] == col("capture_no"), get_change_request_id(end_edit)
    )
    net_changes = versions.filter(~start_request_id.eqNullSafe(end_request_id))
    sides = net_changes.select(
        "device",
        "path",
        "value",
        inline(
            array(
                build_diff_side(start_request_id, True),
                build_diff_side(end_request_id, False),
            )
        ),
    )
    pairs = (
        sides.filter(isnotnull("request_id"))
        .groupBy(*ordered.sort_keys([*CAPTURE_KEYS, "path"]))
        .agg(
            expr("max(if(is_after, NULL, value)) AS before"),
            expr("max(if(is_after, value, NULL)) AS after"),
        )
    )
    return _to_diff_rows(pairs, [*CAPTURE_KEYS, "path"])


def audit_peers(log: DataFrame, polls: DataFrame) -> DataFrame:
    """Reconcile the BGP peers in each router's latest capture with the latest poll of each session.

    ``finding`` is the first match among ``no_capture``, ``not_configured``, ``never_polled``, ``down``
    and ``ok``. Names and addresses are compared as exact strings.
    """
    leaf_rows = _flatten_fragments(get_latest_captures(log)).filter(isnotnull("value"))
    peers = leaf_rows.select(
        col("device").alias("router"),
        paths.extract_entity(col("path"), paths.NEIGHBOR).alias("neighbor"),
    )
    configured_peers = peers.distinct().dropna().withColumn("is_configured", lit(True))
    polled_peers = latest_states(polls.filter(col("neighbor") != UNKNOWN))
    captured_routers = (
        _filter_captures(log)
        .selectExpr("device AS router", "true AS is_captured")
        .distinct()
    )
    finding = (
        when(isnull("is_captured"), "no_capture")
        .when(isnull("is_configured"), "not_configured")
        .when(isnull("state"), "never_polled")
        .when(col("state") != ESTABLISHED, "down")
        .otherwise("ok")
    )
    sessions = configured_peers.join(polled_peers, ["router", "neighbor"], "full").join(
        reshuffle_for_skew_join(captured_routers), "router", "left"
    )
    return sessions.select(
        "router", "neighbor", finding.alias("finding"), "state", "ts"
    )


def detect_drift(log: DataFrame) -> DataFrame:
    """Find devices that deviate from a path's majority value, the one shared by more than half of the fleet.

    To find devices missing a path, the fleet is hashed into buckets (``block``) of bounded size, and each
    bucket's members are compared with the subset that has the path.
    """
    fleet = _filter_captures(log).select("device").distinct()
    fleet_size = fleet.count()
    num_blocks = fleet_size // _DEVICES_PER_BLOCK + 1
    block = pmod(F.hash("device"), lit(num_blocks)).alias("block")

    current_leaves = stage(leaves(get_latest_captures(log)).drop("request_id"))
    value_counts = current_leaves.groupBy("path", col("value").alias("expected")).agg(
        count("*").alias("agreeing_devices")
    )
    majority_values = stage(
        value_counts.filter(col("agreeing_devices") * 2 > fleet_size)
    )
    devices_by_block = reshuffle_for_skew_join(
        fleet.groupBy(block).agg(collect_list("device").alias("members"))
    )
    actual_values = (
        current_leaves.join(majority_values, "path", "left_semi")
        .groupBy("path", block)
        .agg(
            collect_list(struct("device", col("value").alias("actual"))).alias(
                "holders"
            )
        )
    )
    joined = (
        majority_values.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        .join(actual_values, ["path", "block"], "left")
        .join(devices_by_block, "block")
        .withColumn("holders", ifnull("holders", array()))
    )
    mismatched = F.filter("holders", lambda entry: entry["actual"] != col("expected"))
    missing = transform(
        array_except("members", "holders.device"),
        lambda device: struct(
            device.alias("device"), lit(None).cast("string").alias("actual")
        ),
    )
    deviations = joined.select(
        "path", "expected", "agreeing_devices", inline(concat(mismatched, missing))
    )
    return deviations.select("device", "path", "expected", "actual", "agreeing_devices")
