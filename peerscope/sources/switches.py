"""Parse JSON and XML switch documents into one row per interface, using strings to preserve invalid values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat,
    concat_ws,
    flatten,
    from_xml,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    struct,
    transform,
    when,
)

from peerscope.functions import json_values
from peerscope.functions.binding import bind_columns
from peerscope.functions.json_values import Json
from peerscope.functions.text import fill_null

SWITCH_JSON = "switch_json"
SWITCH_XML = "switch_xml"
NO_HOSTNAME = "(no hostname)"

# An interface's scalar fields, followed by its only repeated field.
_LEAVES = ("name", "description", "speed", "mode", "access-vlan")
_TRUNKED_VLAN = "trunked-vlan"

_XML_INTERFACE_FIELDS = ", ".join(
    f"`{name}`: ARRAY<STRING>" for name in (*_LEAVES, _TRUNKED_VLAN)
)
_XML_SWITCH_SCHEMA = f"STRUCT<hostname: ARRAY<STRING>, interface: ARRAY<STRUCT<{_XML_INTERFACE_FIELDS}>>>"
_XML_FILE_SCHEMA = f"""
    data ARRAY<STRUCT<switch: ARRAY<{_XML_SWITCH_SCHEMA}>>>,
    xs_any ARRAY<STRING>, stray_text ARRAY<STRING>, file_end STRING, malformed STRING"""
_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "valueTag": "stray_text",
    "columnNameOfCorruptRecord": "malformed",
}
_XML_PROLOG_PATTERN = r"\A\x{FEFF}?(?:<\?xml\s[^>]*+>)?(?:\s*+<!DOCTYPE[^>\[]*+>)?"


def _column_name(field_name: str) -> str:
    return field_name.replace("-", "_")


def parse_switch_json_documents(files: DataFrame) -> DataFrame:
    """Return one row per file with its hostname, interface ``entries`` and whether it is a ``readable`` JSON object."""
    document = Json.of(col("parsed"), col("content"))
    return bind_columns(files, parsed=json_values.parse(col("content"))).select(
        "file_id",
        "file_name",
        document.is_object().alias("readable"),
        fill_null(document["switch"]["hostname"].text(), NO_HOSTNAME).alias("hostname"),
        document["switch"]["interface"].entries().alias("entries"),
    )


def explode_interface_entries(documents_df: DataFrame) -> DataFrame:
    """Explode parsed JSON documents into one ``entry`` per interface object, with a 1-based ``pos``."""
    return (
        documents_df.select(
            "file_id", "hostname", posexplode_outer("entries").alias("index", "entry")
        )
        .filter(Json.of_entry(col("entry")).is_object())
        .select("file_id", (col("index") + 1).alias("pos"), "hostname", "entry")
    )


def json_interfaces(files: DataFrame) -> DataFrame:
    """Extract interfaces from JSON documents. ``trunked_vlan`` remains JSON so non-array values can be detected."""
    entry = Json.of_entry(col("entry"))
    trunked_vlan = when(
        entry[_TRUNKED_VLAN].is_present(),
        json_values.minify_json(entry[_TRUNKED_VLAN].written()),
    )
    return explode_interface_entries(parse_switch_json_documents(files)).select(
        "file_id",
        "pos",
        "hostname",
        *(entry[name].text().alias(_column_name(name)) for name in _LEAVES),
        trunked_vlan.alias("trunked_vlan"),
    )


def xml_interfaces(files: DataFrame) -> DataFrame:
    """Extract interfaces from well-formed XML documents, ignoring namespace prefixes. ``trunked_vlan`` is an array.

    Spark's parser ignores the root element's name and any content after it. Each document is therefore
    wrapped in an outer element, to check that it consists of a single ``data`` element and nothing else.
    """
    body = regexp_replace("content", _XML_PROLOG_PATTERN, "")
    parsed_xml = from_xml(
        concat(lit("<file>"), body, lit("<file_end/></file>")),
        _XML_FILE_SCHEMA,
        _XML_OPTIONS,
    )
    is_well_formed = (
        isnull("file.malformed")
        & isnotnull("file.file_end")
        & isnull("file.xs_any")
        & ~concat_ws("", "file.stray_text").rlike(r"\S")
        & (array_size("file.data") == 1)
    )

    def extract_interfaces(switch: Column) -> Column:
        hostname = fill_null(get(switch["hostname"], 0), NO_HOSTNAME).alias("hostname")
        return transform(
            switch["interface"],
            lambda interface: struct(hostname, interface.alias("children")),
        )

    flattened_interfaces = flatten(
        array_compact(transform(get("file.data", 0)["switch"], extract_interfaces))
    )
    documents_df = bind_columns(files, file=parsed_xml).filter(is_well_formed)
    interfaces_df = documents_df.select(
        "file_id", posexplode(flattened_interfaces).alias("index", "found")
    )
    children = col("found.children")
    return interfaces_df.select(
        "file_id",
        (col("index") + 1).alias("pos"),
        "found.hostname",
        *(get(children[name], 0).alias(_column_name(name)) for name in _LEAVES),
        children[_TRUNKED_VLAN].alias("trunked_vlan"),
    )
