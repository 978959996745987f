"""Handle JSON nested beyond the depth limits of regex patterns and Spark's recursive VARIANT processing.

Deeply nested containers are collapsed into placeholder strings that encode their exact text, and restored
on serialization. Finding them requires a bracket-counting scan, which typical rows skip.

These expressions are part of every parse. They are SQL strings because those are much faster to build.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr

_PATTERN_LEVELS, _VARIANT_LEVELS = 24, 200

STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_CONTENT_PATTERN = rf'[^"\[\]{{}}]++|{STRING_TOKEN}'
_CONTAINER_PATTERN = (
    "|".join([rf"[\[{{](?:{_FLAT_CONTENT_PATTERN}"] * _PATTERN_LEVELS)
    + r")*+[\]}]" * _PATTERN_LEVELS
)
VALUE_PATTERN = rf'{STRING_TOKEN}|[^\s",\[\]{{}}]++|{_CONTAINER_PATTERN}'
_IS_SHALLOW_SQL = rf"whole RLIKE r'\A\s*+(?:{VALUE_PATTERN})\s*+\z'"

# A random constant, so that strings in a document aren't mistaken for placeholders.
_PLACEHOLDER_MARKER = "folded-7c1f0b52e8a94d36b0d5"


def _split_at_depth_sql(split_condition: str) -> str:
    """Build SQL to split ``whole`` around containers at ``{depth}``. Each ``part`` ``opens`` one or follows one."""
    return rf"""zip_with(
        array(binary(whole)),
        array(aggregate(
            transform(
                regexp_extract_all(whole, r'\G(?:{_FLAT_CONTENT_PATTERN})*+[\[\]{{}}]', 0),
                token -> named_struct('size', octet_length(token), 'opens', int(right(token, 1) IN ('[', '{{')))),
            named_struct('depth', 0, 'at', 0, 'cuts', array(named_struct('at', 0, 'opens', 1))),
            (seen, token) -> named_struct(
                'depth', seen.depth + 2 * token.opens - 1,
                'at', seen.at + token.size,
                'cuts', if(
                    {split_condition.format(depth="(seen.depth + token.opens)")},
                    seen.cuts || array(named_struct('at', seen.at + token.size - token.opens, 'opens', token.opens)),
                    seen.cuts))).cuts),
        (data, cuts) -> transform(cuts, (cut, n) -> named_struct(
            'part', string(substring(data, cut.at + 1, coalesce(get(cuts, n + 1).at, length(data)) - cut.at)),
            'opens', cut.opens = 1)))[0]"""


def _strict_parse_sql(text: str) -> str:
    """Build SQL that parses exactly one JSON value, wrapped as the first element of an array.

    Spark's parser ignores trailing content. The input's hash is appended as a sentinel second element,
    which the parser only reaches if nothing follows the value.
    """
    return f"""transform(
        array(try_parse_json('[' || {text} || ',' || xxhash64({text}) || ']')),
        parsed -> if(try_variant_get(parsed, '$[1]', 'bigint') = xxhash64({text}), parsed, NULL))[0]"""


_COLLAPSED_JSON_SQL = f"""array_join(transform(
    {_split_at_depth_sql(f"{{depth}} = {_PATTERN_LEVELS + 1}")},
    (cut, n) -> if(n % 2 = 0, cut.part, '"{_PLACEHOLDER_MARKER}' || hex(cut.part) || '{_PLACEHOLDER_MARKER}"')), '')"""

# Validate in layers, innermost first. A valid container is replaced with [] in its parent layer.
_IS_VALID_SQL = f"""aggregate(
    {_split_at_depth_sql(f"{{depth}} > 0 AND {{depth}} % {_VARIANT_LEVELS} = 0")},
    CAST(array() AS ARRAY<STRING>),
    (layers, cut) -> CASE
        WHEN cut.opens THEN array(cut.part) || layers
        WHEN {_strict_parse_sql("get(layers, 0)")} IS NOT NULL
        THEN array(get(layers, 1) || '[]' || cut.part) || slice(layers, 3, size(layers)) END,
    layers -> size(layers) = 1 AND {_strict_parse_sql("get(layers, 0)")} IS NOT NULL)"""

_PARSABLE_JSON_SQL = f"""CASE
    WHEN octet_length(whole) < {2 * _VARIANT_LEVELS}
        OR octet_length(whole) - octet_length(replace(replace(whole, '['), '{{')) < {_VARIANT_LEVELS}
        OR {_IS_SHALLOW_SQL} THEN whole
    WHEN {_IS_VALID_SQL} THEN {_COLLAPSED_JSON_SQL} END"""


def _apply_sql_expression(text: Column, expression: str) -> Column:
    return call_function("transform", array(text), expr(f"whole -> {expression}"))[0]


def parse_strict_wrapped(text: Column) -> Column:
    """Parse strict JSON into the first element of a variant array. Return null for invalid input."""
    return _apply_sql_expression(
        _apply_sql_expression(text, _PARSABLE_JSON_SQL), _strict_parse_sql("whole")
    )


def collapse_deep_json(text: Column) -> Column:
    """Replace deeply nested containers in valid JSON with placeholders so that it matches ``VALUE_PATTERN``."""
    return _apply_sql_expression(
        text, f"if({_IS_SHALLOW_SQL}, whole, {_COLLAPSED_JSON_SQL})"
    )


def restore_deep_json(text: Column) -> Column:
    """Replace the placeholders in JSON text with the original containers."""
    parts_sql = f"""transform(split(whole, '"{_PLACEHOLDER_MARKER}|{_PLACEHOLDER_MARKER}"'), (part, n) -> if(n % 2 = 0, part, string(unhex(part))))"""
    return _apply_sql_expression(
        text,
        f"if(contains(whole, '{_PLACEHOLDER_MARKER}'), array_join({parts_sql}, ''), whole)",
    )
