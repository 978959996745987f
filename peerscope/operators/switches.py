"""Validation of switch interfaces against the switch data model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    col,
    explode,
    isnotnull,
    length,
    when,
)

from peerscope.functions.json_values import Json
from peerscope.functions.text import cast_if_matches, fill_null
from peerscope.sources.switches import explode_interface_entries

# Data model constraints.
NAME_PATTERN = r"Ethernet0/[0-9]+\z"
DESCRIPTION_LENGTH_RANGE = (4, 50)
VLAN_RANGE = (1, 4094)
MAX_SPEED = 4_294_967_295
ACCESS, TRUNK = "access", "trunk"


def _fails(check: Column) -> Column:
    return ~fill_null(check, False)


def _violated_rule_codes(rules: dict[str, Column]) -> Column:
    """Return an array of the rule codes whose violation condition is true, in rule order."""
    return array_compact(
        array(*(when(condition, code) for code, condition in rules.items()))
    )


def _interface_errors(interface: Json) -> Column:
    speed = interface["speed"]
    vlan = interface["access-vlan"]
    vlans = interface["trunked-vlan"]
    mode = interface["mode"].cast("string")
    speed_mbps = speed.integer()

    def is_invalid_vlan(value: Json) -> Column:
        return _fails(value.integer().between(*VLAN_RANGE))

    return _violated_rule_codes(
        {
            "invalid_name": _fails(
                interface["name"].cast("string").rlike(NAME_PATTERN)
            ),
            "invalid_description": _fails(
                length(interface["description"].text()).between(
                    *DESCRIPTION_LENGTH_RANGE
                )
            ),
            "invalid_mode": _fails(mode.isin(ACCESS, TRUNK)),
            "missing_speed": ~speed.is_present(),
            "speed_not_integer": speed.is_present() & speed_mbps.isNull(),
            "negative_speed": speed_mbps < 0,
            "missing_access_vlan": (mode == ACCESS) & ~vlan.is_present(),
            "invalid_access_vlan": (mode == ACCESS)
            & vlan.is_present()
            & is_invalid_vlan(vlan),
            "missing_trunked_vlan": (mode == TRUNK) & ~vlans.is_present(),
            "invalid_trunked_vlan": (mode == TRUNK)
            & vlans.is_present()
            & fill_null(array_contains(vlans.map(is_invalid_vlan), True), True),
        }
    )


def audit_interfaces(documents: DataFrame) -> DataFrame:
    """Return each interface in the parsed JSON documents with its comma-separated validation error codes."""
    interface = Json.of_entry(col("entry"))
    return explode_interface_entries(documents).select(
        "file_id",
        "pos",
        "hostname",
        interface["name"].text().alias("name"),
        array_join(_interface_errors(interface), ",").alias("errors"),
    )


def summarize_audit(documents: DataFrame) -> DataFrame:
    """Count total and invalid interfaces per readable document. Each document is one row, so no shuffle is needed."""
    interfaces = F.filter("entries", lambda entry: Json.of_entry(entry).is_object())
    invalid = F.filter(
        interfaces,
        lambda entry: array_size(_interface_errors(Json.of_entry(entry))) > 0,
    )
    counts = documents.filter("readable").select(
        "file_id",
        "hostname",
        fill_null(array_size(interfaces), 0).cast("bigint").alias("interfaces"),
        fill_null(array_size(invalid), 0).cast("bigint").alias("failed"),
    )
    return counts.withColumn("all_valid", col("failed") == 0)


def find_model_violations(interfaces: DataFrame) -> DataFrame:
    """Check XML interfaces for duplicate names and VLANs, VLANs that conflict with the mode, and invalid speeds."""
    first_pos = F.min("pos").over(Window.partitionBy("file_id", "name"))
    mode, vlans = col("mode"), col("trunked_vlan")
    violations = _violated_rule_codes(
        {
            "duplicate_name": isnotnull("name") & (col("pos") > col("first_pos")),
            "duplicate_vlan": array_size(array_distinct(vlans)) < array_size(vlans),
            "access_vlan_wrong_mode": isnotnull("access_vlan") & _fails(mode == ACCESS),
            "trunked_vlan_wrong_mode": isnotnull(vlans) & _fails(mode == TRUNK),
            "speed_not_uint32": isnotnull("speed")
            & _fails(cast_if_matches(col("speed"), "[0-9]+", "bigint") <= MAX_SPEED),
        }
    )
    with_first_pos = interfaces.withColumn("first_pos", first_pos)
    return with_first_pos.select(
        "file_id", "pos", explode(violations).alias("violation"), "name"
    )
