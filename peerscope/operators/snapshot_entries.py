"""Parse a snapshot's neighbor and interface entries, accepting the field aliases of all known producers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, upper, when

from peerscope.functions.binding import bind_columns
from peerscope.functions.json_values import Json
from peerscope.functions.text import UNKNOWN, full_match, fill_null

# Aliases for each field, in order of preference.
ADDRESS_ALIASES = ("neighbor_ip", "neighbor-address", "ip", "neighbor", "neighbor_addr")
STATE_ALIASES = ("state", "session-state")
NAME_ALIASES = ("name", "interface", "interface_name", "ifname")
INPUT_ALIASES = ("in_packets", "in-octets", "inOctets", "in", "inPackets")
OUTPUT_ALIASES = ("out_packets", "out-octets", "outOctets", "out")


def _record_type(*names: str) -> str:
    return f"STRUCT<{', '.join(f'`{name}`: VARIANT' for name in names)}>"


# Casting to these types turns a JSON object into a struct with one field per alias; non-objects become null.
NEIGHBOR_RECORD = _record_type(*ADDRESS_ALIASES, *STATE_ALIASES)
INTERFACE_RECORD = _record_type(*NAME_ALIASES, *INPUT_ALIASES, *OUTPUT_ALIASES)


def _coalesce_aliases(aliases: Sequence[str]) -> Column:
    """Return the value of the first alias in ``record`` that is not missing, null, "" or 0."""

    def null_if_empty_or_zero(name: str) -> Column:
        value = Json(col(f"record.`{name}`"))
        text = value.cast("string")
        has_value = when(value.is_string(), text != "").otherwise(
            ~full_match(text, r"-?0(?:\.0)?")
        )
        return when(has_value, value.root)

    return coalesce(*map(null_if_empty_or_zero, aliases))


def read_neighbors(records: DataFrame) -> DataFrame:
    """Parse ``record`` into ``neighbor`` and an upper-cased ``state``, keeping only rows where both are strings."""
    resolved_df = records.withColumns(
        {
            "neighbor": _coalesce_aliases(ADDRESS_ALIASES),
            "state": _coalesce_aliases(STATE_ALIASES),
        }
    )
    neighbor, state = (Json(col(name)).string() for name in ("neighbor", "state"))
    return bind_columns(
        resolved_df.drop("record"), neighbor=neighbor, state=upper(state)
    ).dropna(subset=["neighbor", "state"])


def read_interfaces(records: DataFrame) -> DataFrame:
    """Parse each non-null ``record`` into ``interface`` and counters, defaulting to ``unknown`` and 0 if missing or invalid."""
    aliases = {
        "interface": NAME_ALIASES,
        "in_packets": INPUT_ALIASES,
        "out_packets": OUTPUT_ALIASES,
    }
    resolved_df = records.filter(isnotnull("record")).withColumns(
        {name: _coalesce_aliases(aliases[name]) for name in aliases}
    )
    counters = {
        name: fill_null(Json(col(name)).integer(), 0)
        for name in ("in_packets", "out_packets")
    }
    name = fill_null(Json(col("interface")).string(), UNKNOWN)
    return resolved_df.drop("record").withColumns({"interface": name, **counters})
