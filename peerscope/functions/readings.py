"""Extract session states and octet counters from the various encodings that devices use."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    expr,
    get,
    isnotnull,
    lit,
    regexp_extract,
    substr,
    substring_index,
    transform,
    when,
)

from peerscope.functions import json_values
from peerscope.functions.binding import let
from peerscope.functions.json_values import Json
from peerscope.functions.text import full_match, fill_null

STATE_LEAF = "session-state"
COUNTER_LEAVES = {"in": "in-octets", "out": "out-octets"}


def direction_of(leaf: Column) -> Column:
    """Map a counter leaf name to ``in`` or ``out``. Return null for any other leaf."""
    return coalesce(
        *(when(leaf == name, direction) for direction, name in COUNTER_LEAVES.items())
    )


def _extract_scalar_fast(
    leaf: Column, json_text: Column, scalar_pattern: str
) -> Column:
    """Extract a bare scalar, or one wrapped as ``{"[mod:]leaf":...}``, without parsing. Return null otherwise.

    This fast path covers nearly all values, and starting a JSON parser is several times more expensive.
    """
    field_name = substring_index(
        substring_index(substr(json_text, lit(3)), '"', 1), ":", -1
    )
    is_wrapped = full_match(
        json_text, rf'\{{"(?:[\w-]++:)?[\w-]++":(?:{scalar_pattern})\}}'
    ) & (field_name == leaf)
    value = btrim(substring_index(json_text, ":", -1), lit('"}'))
    return when(full_match(json_text, scalar_pattern) | is_wrapped, value)


def extract_session_state(
    leaf: Column, json_text: Column, plain_text: Column | None = None
) -> Column:
    """Extract the raw session state from a neighbor update, or null if it is missing or empty.

    The state is the value of a ``session-state`` leaf, or the ``session-state`` field of an object value,
    either top-level or nested under ``state``. ``plain_text`` holds values that aren't JSON-encoded.
    """
    is_state_leaf = leaf == STATE_LEAF

    def extract_from_json(value: Json) -> Column:
        fields = (
            value.qualified(STATE_LEAF),
            value.qualified("state").qualified(STATE_LEAF),
        )
        candidates = array(
            when(is_state_leaf, value.variant()), *(field.variant() for field in fields)
        )
        states = transform(
            candidates, lambda candidate: fill_null(Json(candidate).string(), "")
        )
        return get(array_remove(states, ""), 0)

    fast_path_value = when(
        is_state_leaf, _extract_scalar_fast(leaf, json_text, r'"\w++"')
    )
    state = when(
        isnotnull(json_text),
        coalesce(fast_path_value, json_values.read(json_text, extract_from_json)),
    )
    return (
        state
        if plain_text is None
        else state.when(is_state_leaf & (plain_text != ""), plain_text)
    )


def extract_counter_value(
    leaf: Column, json_text: Column, plain_text: Column | None = None
) -> Column:
    """Extract the unsigned 64-bit value from a counter leaf update, or null if it has none.

    The value is a digits-only number or string, either bare or in an object field named after the leaf.
    """

    def match_digits(text: Column) -> Column:
        return regexp_extract(text, r"\A[0-9]++\z", 0)

    def extract_from_json(value: Json) -> Column:
        field_values = (
            when(leaf == name, value.qualified(name).text())
            for name in COUNTER_LEAVES.values()
        )
        return when(value.is_object(), coalesce(*field_values)).otherwise(value.text())

    fast_path_value = _extract_scalar_fast(leaf, json_text, '0|[1-9][0-9]*+|"[0-9]++"')
    digits = when(
        isnotnull(json_text),
        coalesce(
            fast_path_value,
            match_digits(json_values.read(json_text, extract_from_json)),
        ),
    )
    if plain_text is not None:
        digits = digits.otherwise(match_digits(plain_text))
    return let(
        digits.try_cast("decimal(20,0)"),
        lambda count: when(count < expr(f"{2**64}BD"), count),
    )
